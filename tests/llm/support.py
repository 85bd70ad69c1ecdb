"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from caseflow.runtime import local_table
from tests.support import get_data_dir

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñá öl".split()

#: Names that operators use for output or temporary columns.
COLLIDING_COLUMNS = (
    "score findings findings_0 label spans n_words kept text_0 word_0 mask_0 leader seed position cut cut_0 "
    "component_id linked_id count weight pieces sequence_id text_hash passages"
).split()


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words. Different seeds have negligible n-gram overlap."""
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def replace_words(
    words: Sequence[str], positions: Iterable[int], prefix: str = "x"
) -> list[str]:
    """Return a copy of ``words`` with placeholders at the given positions."""
    positions = set(positions)
    return [
        f"{prefix}{index}" if index in positions else word
        for index, word in enumerate(words)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text or word list) rows, with extra columns that expose column name collisions."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    df = local_table(spark, text_rows, "doc_id long, text string").repartition(
        num_partitions, "doc_id"
    )
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})


#: Null, empty and blank texts, null IDs, a duplicate row, an ID with two texts, and very long texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (None, "a row without an id"),
    (None, None),
    (903, "Twice the same row"),
    (903, "Twice the same row"),
    (904, "one id"),
    (904, "with two texts"),
    (905, "\x00 nul\x00     ﻿ 😀𓀀 İß 漢字、かな。 <|endoftext|>  it's\n\n"),
    (906, "y" * 120_000),
    (907, " ".join(random_words(907, 30_000))),
]


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, keeping an arbitrary row for duplicate IDs."""
    return {row.doc_id: row for row in df.collect()}


def read_shared_rows(
    table_name: str, *column_names: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a shared test table as tuples."""
    arrow_table = pq.read_table(f"{get_data_dir(scale)}/{table_name}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in column_names)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
