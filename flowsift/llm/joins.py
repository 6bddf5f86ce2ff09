"""Skew-resistant joins, using only the DataFrame API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from flowsift.operators.bounded import MAX_BROADCAST_ROWS

_NUM_SALTS = 4096


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, salt_from: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table of any size, with one row per key, salting the join key with a hash of ``salt_from``.

    ``salt_from`` should distinguish rows that share a key. Lookup rows are replicated only for the salts that occur
    with their key, so rare keys cost nothing extra.
    """
    salt_col = unique_column_name("salt", df, lookup)
    salted = df.withColumn(salt_col, pmod(xxhash64(salt_from), lit(_NUM_SALTS)))
    replicated_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, salt_col], how).drop(salt_col)


def join_numeric_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_from: str,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a materialized lookup of a few numeric columns, using a broadcast join up to ``max_rows``, else salting."""
    if lookup.count() <= max_rows:
        return df.join(broadcast(lookup), key, how)
    return join_salted(df, lookup, key, salt_from, how)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
