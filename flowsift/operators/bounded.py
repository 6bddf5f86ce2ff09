"""Size checks for collect and broadcast operations."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from flowsift.errors import ResultTooLargeError

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20
_NUM_SALT_BUCKETS = 64


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raises ``ResultTooLargeError`` above ``limit`` rows instead of truncating."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ResultTooLargeError(f"more than {limit:,} {description}")
    return table


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_source_col: str,
    max_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    The lookup is broadcast if it fits within the row and byte limits. Otherwise a shuffle join is used, with every key
    salted by a hash of ``salt_source_col``.
    """
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows and head.nbytes <= MAX_BROADCAST_BYTES:
        return df.join(
            broadcast(df.sparkSession.createDataFrame(head, lookup.schema)),
            list(join_keys),
            how,
        )
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(salt_source_col), lit(_NUM_SALT_BUCKETS))
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")
