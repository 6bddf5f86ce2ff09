"""Helpers for SparkSession setup, the shared scratch directory, checkpointing and concurrent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 4

# These settings affect only performance and memory use, not results.
_TUNING_DEFAULTS = {
    # Generated code for 80-column rows exceeds the JVM's JIT limit; above this size Spark splits it instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state keys never expire, so store the state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_scratch_dir_lock = threading.RLock()


def build_session(
    app_name: str = "flowsift", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuning defaults. Master and resources come from ``spark-submit`` or ``config``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return apply_tuning_defaults(
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (config or {}))
        .getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's performance defaults without overriding existing session settings."""
    for key, value in _TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    with _scratch_dir_lock:
        sc = spark.sparkContext
        scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if scratch_dir:
            return scratch_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowsift-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared scratch directory for reliable checkpoints, unless a checkpoint directory is already set."""
    with _scratch_dir_lock:
        scratch_dir = get_shared_scratch_dir(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(scratch_dir)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, prefix: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Like ``checkpoint_dataframe``, but as Parquet, which gives later reads column pruning and size statistics."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so that one job's pauses do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run the given jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
