"""Pseudo-random values hashed from a row's key columns, deterministic across task retries and row orderings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from flowsift.schema import SEED


def random_key(salt: str, *key_columns: Column | str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash, independent for each ``salt``. Distinct bigint keys never collide."""
    return xxhash64(lit(f"{salt}/{seed}"), *key_columns)


def random_fraction(salt: str, *key_columns: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_key(salt, *key_columns, seed=seed), 11) / float(
        2**53
    )
