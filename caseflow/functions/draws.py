"""Deterministic pseudorandom values derived from a seed and a row's key columns.

Unlike ``rand``, results don't depend on row order, partitioning or recomputation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def seeded_hash(seed: int, salt: str, *key_cols: Column) -> Column:
    """Hash the key columns to a pseudorandom 64-bit integer. Each seed and salt pair gives independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def seeded_randint(upper_bound: int, seed: int, salt: str, *key_cols: Column) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return pmod(seeded_hash(seed, salt, *key_cols), lit(upper_bound))
