"""Helpers to read document tables, look up rows by id without a full shuffle, and update their text."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from caseflow.sources.files import hadoop_path
from caseflow.sources.tables import read_table

#: Maximum number of 64-bit words in the id Bloom filter, which bounds its broadcast size.
_FILTER_WORDS = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few row groups to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    filesystem, path = hadoop_path(spark, f"{data_dir}/documents.parquet")
    summary = filesystem.getContentSummary(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        max(summary.getFileCount(), summary.getLength() // _ROW_GROUP_BYTES)
        >= parallelism
    ):
        return docs
    return docs.repartition(parallelism, "doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def annotate_documents(docs: DataFrame, findings: Column) -> DataFrame:
    """Return each row's ``doc_id`` and the fields of ``findings``, a struct computed from its ``text``."""
    return (
        select_id_and_text(docs)
        .select("doc_id", findings.alias("findings"))
        .select("doc_id", "findings.*")
    )


def unused_column_name(docs: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    existing = {name.lower() for name in docs.columns}
    return next(
        name for suffix in count() if (name := f"{prefix}_{suffix}") not in existing
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if the table has ``n_chars``, recompute it for rows whose text changed."""
    temp_col = unused_column_name(docs, "text")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(temp_col) != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids`` and rows whose id is definitely absent or null.

    A subsequent join with ``ids`` only needs to shuffle the first DataFrame. Membership is tested with a fixed-size
    Bloom filter, so more ids only raise the false positive rate.
    """
    word_col = unused_column_name(docs, "word")
    mask_col = unused_column_name(docs, "mask")
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = pmod(shiftright(id_hash, 6), lit(_FILTER_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(id_hash, lit(64)).cast("int")
    )
    bloom_filter = ids.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit).alias(mask_col)
    )
    probed = docs.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    is_candidate = col("doc_id").isNotNull() & (
        coalesce(mask_col, lit(0)).bitwiseAND(bit) != 0
    )
    return probed.filter(is_candidate).drop(word_col, mask_col), probed.filter(
        ~is_candidate
    ).drop(word_col, mask_col)


def fetch_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the distinct (``doc_id``, ``text``) rows whose id is in ``ids``."""
    candidates, _ = split_by_ids(select_id_and_text(docs), ids)
    return candidates.join(ids.select("doc_id"), "doc_id", "left_semi").distinct()
