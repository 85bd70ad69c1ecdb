"""Remove passages that duplicate, exactly or with small edits, a passage in a document with a smaller id.

Seeds are short enough that every passage contains several unedited ones, and all of them are joined (``seeds``). The
join identifies the ranges (stretches) of earlier documents that share seeds with a document. Only these ranges are
shuffled for alignment, regardless of source length. Exact matches with each are then chained and aligned (``matching``).

- Of all documents that share ``min_words`` consecutive words verbatim, at most one keeps any of them.
- No two documents keep an entire passage whose shared seeds span one to two times ``min_words`` and leave at most
  twice the allowed edit fraction uncovered.
- Any other passage is also found, unless every pair of its seeds first occurs in some third document.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.llm.corpus import select_id_and_text, split_by_ids
from caseflow.llm.kernels import make_text_udf
from caseflow.llm.matching import Passage, TargetText
from caseflow.llm.passage_spec import PassageSpec
from caseflow.llm.salting import SaltingPlan
from caseflow.llm.seeds import SeedJoinResult
from caseflow.llm.words import NON_BLANK, count_words, split_words, remove_spans
from caseflow.runtime import materialize

#: Words are encoded as hash codes of this dtype for the shuffle.
_CODE_DTYPE = np.dtype("<u4")
_PASSAGE_FIELDS = "first_word int, end_word int, source_id long, source_first_word int, source_end_word int, edits int"
_PASSAGES_SCHEMA = (
    f"doc_id long, text_hash long, passages array<struct<{_PASSAGE_FIELDS}>>"
)
#: Composite key that distinguishes different texts with the same id.
_VERSION_KEY = ["doc_id", "text_hash"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame, spec: PassageSpec = PassageSpec()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words``, ``n_removed_words`` and the removed ``passages``.

    Texts are split on ASCII whitespace and A-Z is lowercased. Passages also include ``start`` and ``end`` offsets in
    code points, and may overlap if their sources differ. If several sources match, the one with the longest anchored
    range is reported, with ties going to the earliest. The output has one row per input row (none for empty input),
    and other columns are ignored. Null texts, short texts and rows with a null id are unchanged. Long texts are aligned
    in full. A document is never its own source, so repeats within a text or between rows with the same id are kept.
    """
    docs = select_id_and_text(docs)
    with _eager_shuffle_cleanup(docs.sparkSession):
        seeds = SeedJoinResult.of(docs, spec)
        doc_passages = _align_in_batches(docs, materialize(seeds.stretches()), seeds)
        removed_ranges = doc_passages.select("doc_id", inline("passages")).select(
            "doc_id", "first_word", "end_word"
        )
        extra_stretches = materialize(seeds.further_stretches(removed_ranges))
        if not extra_stretches.isEmpty():
            grouped = doc_passages.union(
                _align_in_batches(docs, extra_stretches, seeds)
            ).groupBy(_VERSION_KEY)
            doc_passages = materialize(
                grouped.agg(flatten(collect_list("passages")).alias("passages"))
            )

    candidate_docs, unaffected_docs = split_by_ids(
        docs.withColumn("text_hash", xxhash64("text")), doc_passages
    )
    annotated = candidate_docs.join(doc_passages, _VERSION_KEY, "left").unionByName(
        unaffected_docs, allowMissingColumns=True
    )
    result_schema = f"text string, n_words long, n_removed_words long, passages array<struct<start int, end int, {_PASSAGE_FIELDS}>>"
    cleaned = annotated.withColumn(
        "cut", make_text_udf(_remove_passages, result_schema)("text", "passages")
    )
    text = coalesce("cut.text", "text").alias("text")
    return cleaned.select(
        "doc_id", text, "cut.n_words", "cut.n_removed_words", "cut.passages"
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its result is materialized, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _encode_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the word ``codes`` of the documents in ``ids``. The result may include a few false positives."""

    def encode(texts: pa.Array) -> list:
        words = split_words(texts, NON_BLANK)
        codes = words.hashes.astype(_CODE_DTYPE)
        return [
            [
                codes[start:end].tobytes()
                for start, end in pairwise(words.bounds.tolist())
            ]
        ]

    codes = make_text_udf(encode, "codes binary")("text")["codes"].alias("codes")
    return split_by_ids(docs, ids)[0].select(
        "doc_id", xxhash64("text").alias("text_hash"), codes
    )


def _align_in_batches(
    docs: DataFrame, stretches: DataFrame, seeds: SeedJoinResult
) -> DataFrame:
    """Align documents in batches to limit shuffle size, since each source range is shuffled once per target text."""
    n_words = (
        stretches.agg(F.sum(col("end") - col("start") + 2 * seeds.spec.margin)).first()[
            0
        ]
        or 0
    )
    n_batches = max(math.ceil(n_words * _CODE_DTYPE.itemsize / seeds.wave_bytes), 1)
    batch_id = pmod(xxhash64("doc_id"), lit(n_batches))
    batch_results = (
        _align(docs, stretches.where(batch_id == i), seeds.spec)
        for i in range(n_batches)
    )
    return reduce(DataFrame.union, batch_results)


def _align(docs: DataFrame, stretches: DataFrame, spec: PassageSpec) -> DataFrame:
    """Return the passages of each text that has any. Sources are streamed one at a time, however many there are."""
    source_salting = SaltingPlan.of(
        materialize(stretches.groupBy("source_id").count()), ["source_id"], "count"
    )
    sources = _encode_documents(
        docs, stretches.select(col("source_id").alias("doc_id"))
    ).select("doc_id", "codes")
    offset = greatest(col("start") - spec.margin, lit(0))
    size = col("end") + spec.margin - offset
    excerpts = source_salting.join(
        stretches, sources.toDF("source_id", "codes"), ["source_id"]
    ).select(
        "doc_id",
        "source_id",
        offset.alias("offset"),
        substring(
            "codes", offset * _CODE_DTYPE.itemsize + 1, size * _CODE_DTYPE.itemsize
        ).alias("codes"),
        (col("start") - col("end")).alias("rank"),
    )
    rows = _encode_documents(docs, stretches).unionByName(
        excerpts, allowMissingColumns=True
    )
    sorted_rows = rows.repartition("doc_id").sortWithinPartitions(
        "doc_id", "rank", "source_id", "offset", "codes"
    )
    align_fn = partial(
        _align_partition,
        spec=spec,
        schema=to_arrow_schema(StructType.fromDDL(_PASSAGES_SCHEMA)),
    )
    return materialize(
        sorted_rows.select(*_VERSION_KEY, "source_id", "offset", "codes").mapInArrow(
            align_fn, _PASSAGES_SCHEMA
        )
    )


def _align_partition(
    batches: Iterator[pa.RecordBatch], spec: PassageSpec, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Align one partition. Rows must be grouped by ``doc_id``, with target texts before their source excerpts."""

    def iter_results() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for doc_id, doc_rows in groupby(rows, itemgetter(0)):
            targets = {}
            for _, text_hash, source_id, offset, codes in doc_rows:
                if source_id is None:
                    targets[text_hash] = TargetText(
                        np.frombuffer(codes, _CODE_DTYPE), spec
                    )
                    continue
                for target in targets.values():
                    target.compare(source_id, offset, np.frombuffer(codes, _CODE_DTYPE))
            for text_hash, target in targets.items():
                if target.passages:
                    yield {
                        "doc_id": doc_id,
                        "text_hash": text_hash,
                        "passages": target.passages,
                    }

    results = iter_results()
    while rows := list(islice(results, 1024)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _remove_passages(texts: pa.Array, found: pa.Array) -> tuple:
    """Remove the ``found`` passages from each text. The output text is null for rows without passages."""
    rows = np.flatnonzero(found.is_valid())
    words = split_words(texts.take(rows), NON_BLANK)
    cleaned_texts = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    passage_records = [[]] * len(texts)
    for i, (row, row_passages) in enumerate(
        zip(rows, found.take(rows).to_pylist(), strict=True)
    ):
        passages = _merge_exact_passages(
            {Passage(**passage) for passage in row_passages}
        )
        word_ranges = [passage[:2] for passage in passages]
        removed_ranges = _merge_intervals(word_ranges)
        starts, ends = words.characters(i, *np.array(word_ranges + removed_ranges).T)
        cleaned_texts[row] = remove_spans(
            texts[row].as_py(), starts[len(passages) :], ends[len(passages) :]
        )
        n_removed[row] = sum(end - start for start, end in removed_ranges)
        passage_records[row] = [
            (start, end, *passage)
            for start, end, passage in zip(starts, ends, passages)
        ]
    return cleaned_texts, count_words(texts, NON_BLANK), n_removed, passage_records


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted, half-open intervals that overlap or are adjacent."""
    merged = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _merge_exact_passages(passages: set[Passage]) -> list[Passage]:
    """Merge exact passages that overlap in both the text and the source, and sort the result by first word."""

    def merge_key(passage: Passage) -> tuple:
        return (
            passage.edits,
            passage.source_id,
            passage.source_first_word - passage.first_word,
        )

    merged = []
    for passage in sorted(passages, key=lambda passage: (merge_key(passage), passage)):
        last = merged[-1] if merged else None
        if (
            not last
            or passage.edits
            or merge_key(passage) != merge_key(last)
            or passage.first_word > last.end_word
        ):
            merged.append(passage)
        elif passage.end_word > last.end_word:
            merged[-1] = last._replace(
                end_word=passage.end_word, source_end_word=passage.source_end_word
            )
    return sorted(merged)
