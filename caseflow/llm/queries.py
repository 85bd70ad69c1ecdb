"""Predefined ``(spark, data_dir)`` jobs that run each operator on its full input table and return row-level results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from caseflow.functions.columns import array_literal
from caseflow.llm.bayes_lsh import SimilaritySpec
from caseflow.llm.corpus import read_documents
from caseflow.llm.decontamination import find_contamination
from caseflow.llm.licenses import scan_licenses
from caseflow.llm.near_duplicates import find_near_duplicates
from caseflow.llm.packing import ID_BYTES, pack
from caseflow.llm.passages import remove_repeated_passages
from caseflow.llm.pii.candidates import HIGH_CONFIDENCE_GENERATORS, PII_KINDS
from caseflow.llm.pii.redaction import find_pii
from caseflow.llm.quality_classifier import fit_quality_model
from caseflow.llm.quality_rules import apply_rules
from caseflow.llm.sharding import shard_documents
from caseflow.llm.token_counts import count_tokens
from caseflow.llm.tokenization import tokenizer_path
from caseflow.llm.toxicity import fit_toxicity
from caseflow.llm.whitening import fit_whitening, is_finite_vector
from caseflow.runtime import materialize
from caseflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Embeddings are quantized to integers with a step size of ``1 / QUANTIZATION_STEPS``.
QUANTIZATION_STEPS = 256


@dataclass(frozen=True)
class LabelTask:
    """A binary classification task: its column in ``labels``, held-out fold and decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    @property
    def held_out(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels")
        return labels.filter(~self.held_out).select(
            "doc_id", col(self.label).alias("label")
        )

    def report(self, scores: DataFrame, *extra_columns: Column | str) -> DataFrame:
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        return scores.select(
            "doc_id",
            self.held_out.alias("held_out"),
            "score",
            predicted,
            *extra_columns,
        )


TOXICITY_TASK = LabelTask("toxic", folds=3, held_out_fold=1, threshold=0.7)
QUALITY_TASK = LabelTask("quality", folds=5, held_out_fold=0, threshold=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, citing its nearest labelled example if they share an informative term."""
    docs = read_documents(spark, data_dir)
    scores = fit_toxicity(docs, TOXICITY_TASK.training_labels(spark, data_dir)).score(
        docs
    )
    nearest = get("evidence", 0)
    evidence = nearest["example_id"].alias("nearest_example"), nearest[
        "similarity"
    ].alias("cosine")
    return TOXICITY_TASK.report(scores, *evidence)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, their spans, and the most restrictive category."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        "category",
        array_max("matches.containment").alias("containment"),
        _format_spans(col("matches"), "license").alias("spans"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or too repetitive, and the result of all quality rules."""
    count_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *count_names,
        arrays_overlap("failed_rules", lit(["length", "repeat_word_ratio"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages of 50+ words that duplicate earlier documents, and a hash of the remaining text.

    ``n_repeaters`` counts the later documents that had a passage removed as a duplicate of this one.
    ``has_duplicate`` is true for both the source document and the documents that repeat it.
    """
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    report = materialize(deduplicated.withColumn("text", sha2("text", 256)))
    source_ids = report.select(
        explode(array_distinct("passages.source_id")).alias("doc_id")
    )
    return report.join(source_ids.groupBy("doc_id").count(), "doc_id", "left").select(
        "doc_id",
        "n_words",
        "n_removed_words",
        size("passages").cast("long").alias("n_passages"),
        coalesce("count", lit(0)).alias("n_repeaters"),
        ((col("n_removed_words") > 0) | isnotnull("count")).alias("has_duplicate"),
        _format_spans(col("passages"), "source_id").alias("spans"),
        col("text").alias("kept_text_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(TOKENIZER_FILE)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.85 on 3-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilaritySpec(shingle_words=3, threshold=0.85)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's high-confidence PII spans, along with all spans to redact."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans_by_kind(spans: Column) -> Column:
        kinds = lit(list(PII_KINDS))
        keyed_spans = transform(
            spans,
            lambda span: struct(
                array_position(kinds, span["kind"]), span.alias("span")
            ),
        )
        return _format_spans(sort_array(keyed_spans)["span"], "kind")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(generator.kind) for generator in HIGH_CONFIDENCE_GENERATORS),
        sha2(
            format_spans_by_kind(F.filter("spans", lambda span: span["certain"])), 256
        ).alias("base_sha256"),
        format_spans_by_kind(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences and a checksum of its token ids."""
    sequences = pack(read_documents(spark, data_dir), tokenizer_path(TOKENIZER_FILE))
    piece_token_ids = substring(
        "token_ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    checksum = crc32(piece_token_ids).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from ``benchmark`` items, and hash the matching item ids."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, using a byte-level CNN trained on the labels."""
    docs = read_documents(spark, data_dir)
    return QUALITY_TASK.report(
        fit_quality_model(docs, QUALITY_TASK.training_labels(spark, data_dir)).score(
            docs
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each finite embedding and whiten it along the top four principal components of the ``n`` distinct ones.

    ``deviation`` is ``n**2`` times the exact squared distance from their mean, or null if that overflows a long.
    ``identity_error`` measures how far the whitened covariance is from the identity matrix.
    """
    quantized_embedding = transform(
        "embedding", lambda x: floor(x.cast("double") * QUANTIZATION_STEPS)
    )
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantized_df = valid_df.select("vec_id", quantized_embedding.alias("embedding"))
    distinct_df = materialize(quantized_df.select("embedding").distinct())
    model = fit_whitening(distinct_df).strongest(4)

    totals_df = (
        distinct_df.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast("decimal(28,0)")))
    )
    dimension_sums = array_literal(
        (total for _, total in sorted(totals_df.collect())), "string"
    ).try_cast("array<bigint>")
    n = lit(model.n_rows).cast("long")

    def center_and_scale(value: Column, total: Column) -> Column:
        return try_subtract(try_multiply(n, coalesce(value, lit(0))), total)

    centered = zip_with("embedding", dimension_sums, center_and_scale)
    deviation = aggregate(
        centered, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened_df = quantized_df.select(
        "vec_id",
        deviation.alias("deviation"),
        model.apply(col("embedding")).alias("whitened"),
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        array_literal(model.explained, "double")[col("index")].alias("explained"),
        lit(model.identity_error(distinct_df)).alias("identity_error"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, balanced by bytes and range-partitioned on language, source and length."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    sharded = shard_documents(
        docs, ["lang", "source", "n_chars"], n_shards=16, keep=["doc_id", "text_crc32"]
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
