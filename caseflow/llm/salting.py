"""Salted joins against a lookup table, for data in which a single key may account for a large share of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

#: A hot key must hold more than 1 / MAX_HOT_KEYS of all rows, which bounds the number of keys that are broadcast.
MAX_HOT_KEYS = 1 << 16
#: Each salt value replicates the key's lookup rows, which isn't worth the cost for fewer rows than this.
MIN_ROWS_PER_SALT = 128


@dataclass(frozen=True)
class SaltingPlan:
    """The hot keys of a table and the number of salt values (``parts``) for each; ``hot`` is None if there are none."""

    hot: DataFrame | None

    @classmethod
    def of(cls, key_counts: DataFrame, keys: Sequence[str], size: str = "size") -> Self:
        """Detect hot keys from a materialized table that has one row per key, with its row count in ``size``."""
        total_rows, max_key_rows = key_counts.agg(F.sum(size), F.max(size)).first()
        rows_per_salt = max(
            MIN_ROWS_PER_SALT, math.ceil((total_rows or 0) / MAX_HOT_KEYS)
        )
        if (max_key_rows or 0) <= rows_per_salt:
            return cls(None)
        return cls(
            key_counts.filter(col(size) > rows_per_salt).select(
                *keys, ceil(col(size) / rows_per_salt).alias("parts")
            )
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, salting hot keys to spread their rows across partitions.

        The salt is a hash of the ``by`` columns (all columns by default), so it is deterministic across task retries.
        """
        if self.hot is None:
            return rows.join(lookup, list(keys), how)
        hot_keys = broadcast(self.hot.toDF(*keys, "parts"))
        n_salts = coalesce("parts", lit(1))
        salt = pmod(xxhash64(*(by or rows.columns)), n_salts)
        salted_rows = rows.join(hot_keys, list(keys), "left").withColumn("salt", salt)
        replicated_lookup = lookup.join(hot_keys, list(keys), "left").withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        )
        return (
            salted_rows.drop("parts")
            .join(replicated_lookup.drop("parts"), [*keys, "salt"], how)
            .drop("salt")
        )
