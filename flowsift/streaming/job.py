"""A streaming job and the output table that it maintains."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsift.session import apply_tuning_defaults
from flowsift.sources.merged_table import MergedTable, keep_latest
from flowsift.sources.tables import get_parquet_options
from flowsift.sources.workspace import Workspace


@dataclass(frozen=True)
class StreamJob:
    """A streaming job checkpointed in the workspace under its name, so rebuilding the same job resumes it.

    Jobs set no watermark, because sensors and scoring runs deliver flows weeks late and those must not be dropped.
    """

    workspace: Workspace
    name: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Start a query that updates the table on a processing-time trigger until stopped."""
        return self._resuming().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._resuming().trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _resuming(self) -> DataStreamWriter:
        apply_tuning_defaults(self.workspace.spark)
        return self.writer.option(
            "checkpointLocation", self.workspace.path("progress", self.name)
        )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key across all micro-batches.

    Streaming ``dropDuplicates`` shuffles every row by key. Each Arrow batch is therefore deduplicated locally first,
    so that a heavily duplicated key does not skew the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def build_append_job(
    workspace: Workspace, name: str, stream_df: DataFrame
) -> StreamJob:
    """Build a job that appends a stream to a Parquet table with exactly-once semantics."""
    output_dir = workspace.path("live", name)
    writer = stream_df.writeStream.format("parquet").options(
        path=output_dir, **get_parquet_options(stream_df)
    )
    return StreamJob(
        workspace,
        name,
        writer,
        lambda: workspace.spark.read.schema(stream_df.schema).parquet(output_dir),
    )


def build_update_job(
    workspace: Workspace,
    name: str,
    agg_df: DataFrame,
    keys: Sequence[str],
    counter_col: str,
) -> StreamJob:
    """Build a job that upserts the groups changed by each micro-batch. ``counter_col`` must increase monotonically."""
    table = MergedTable(workspace, f"live/{name}", keep_latest(keys, [counter_col]))
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.deliver)
    return StreamJob(workspace, name, writer, lambda: table.read(agg_df.schema))
