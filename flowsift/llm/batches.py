"""Size limit for the Arrow batches that send text to Python workers."""

from pyspark.sql import SparkSession

TEXT_BATCH_BYTES = 4 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already set. Jobs call this; operators never change the session config.

    Several copies of a batch are held outside the JVM heap, so Spark's default of 64 MB costs hundreds of MB per core.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(TEXT_BATCH_BYTES))
