"""A merge-on-read table that is updated incrementally, one batch at a time."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from flowsift.errors import MissingOutputError
from flowsift.sources.workspace import Workspace

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest(keys: Sequence[str], order_by: Sequence[str]) -> MergeFunction:
    """Return a merge function that deduplicates on ``keys``, keeping the row with the greatest ``order_by`` values."""

    def merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(max_by(struct(*df.columns), struct(*order_by)).alias("row"))
            .select("row.*")
        )

    return merge


def sum_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.columns if name not in keys]
        )

    return merge


class MergedTable:
    """A table that appends batches and merges on read, so write cost scales with batch size rather than table size.

    Compaction is tiered: once a level reaches ``max_parts`` parts, they are compacted into one part at the next level.
    Older, larger parts are untouched, so each row is rewritten once per level and few parts are active at a time.
    Each part's manifest lists the earlier parts that are still active.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        merge_fn: MergeFunction = lambda df: df,
        max_parts: int = 16,
    ):
        self._workspace = workspace
        self._name = name
        self._merge = merge_fn
        self._max_parts = max(max_parts, 2)

    def deliver(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch, skipping replays (IDs at or below the last committed ID). Compatible with ``foreachBatch``.

        A batch without an ID is always written, which is safe for idempotent merges such as ``keep_latest``.
        """
        part_levels, last_batch_id = self._state()
        if None not in (batch_id, last_batch_id) and batch_id <= last_batch_id:
            # A replayed batch must still be evaluated, or the streaming query cannot commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        level, parts_to_compact = 0, []
        while (
            len(
                parts_at_level := [
                    part for part in part_levels if part_levels[part] == level
                ]
            )
            + 1
            >= self._max_parts
        ):
            level, parts_to_compact = level + 1, parts_to_compact + parts_at_level
        if parts_to_compact:
            batch_df = self._merge(
                batch_df.unionByName(self._load(parts_to_compact, batch_df.schema))
            )
        retained = {
            part: part_levels[part]
            for part in part_levels
            if part not in parts_to_compact
        }
        manifest = {
            "earlier": retained,
            "level": level,
            "last_id": last_batch_id if batch_id is None else batch_id,
        }
        self._workspace.save_table(self._name, batch_df, json.dumps(manifest).encode())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the merged table. A table with no batches reads as empty if ``schema`` is given, and raises if not."""
        part_levels, _ = self._state()
        if not part_levels and schema is None:
            raise MissingOutputError(
                f"{self._workspace.root} holds no saved '{self._name}'"
            )
        return self._merge(self._load(list(part_levels), schema))

    def _state(self) -> tuple[dict[str, int], int | None]:
        """Return the compaction level of each active part and the last committed batch ID."""
        version = self._workspace.current_version(self._name)
        if version is None:
            return {}, None
        manifest = json.loads(self._workspace.note(self._name, version))
        return manifest["earlier"] | {version: manifest["level"]}, manifest["last_id"]

    def _load(self, parts: list[str], schema: StructType | None) -> DataFrame:
        reader = self._workspace.spark.read
        paths = [self._workspace.path(self._name, part) for part in parts]
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)
