"""Score toxicity with a k-nearest-neighbour classifier over TF-IDF cosine similarity.

Only a few words make a long text toxic, so cosine similarity over all words would match on topic instead of tone.
The features are therefore the words and stems significantly associated with the label, as is usual for
nearest-neighbour text classifiers (Yang and Pedersen, 1997), plus one out-of-vocabulary (OOV) feature for the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    lit,
    log,
    when,
)

from caseflow.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    mix64,
    offsets_to_row_ids,
)
from caseflow.llm.block_max import BlockMaxIndex
from caseflow.llm.corpus import annotate_documents, select_id_and_text
from caseflow.llm.kernels import (
    to_list_array,
    map_texts,
    broadcast_model,
    make_text_udf,
)
from caseflow.llm.training import Calibration, sample_labelled_documents
from caseflow.llm.words import ALPHANUMERIC, read_leading_bytes, split_words
from caseflow.runtime import materialize

_STEM_BYTES = 4
#: Added to every cosine distance so that an exact match gets a large but finite vote weight.
_MIN_DISTANCE = 0.05
_MAX_EVIDENCE_EXAMPLES = 3
_PREDICTION_SCHEMA = "score double, evidence array<struct<example_id long, similarity double, toxic_share double>>"


@dataclass(frozen=True)
class ToxicitySpec:
    """Classifier settings. The example limits bound the vocabulary size and the broadcast size."""

    neighbours: int = 9
    max_examples: int = 50_000
    max_example_bytes: int = 128 << 20
    #: Feature selection thresholds: a term's G-test statistic against the label, and its toxic-to-clean rate ratio.
    min_significance: float = 12.0
    min_rate_ratio: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the broadcast vectorizer, the broadcast example index and the score calibration."""

    space: Broadcast
    examples: Broadcast
    calibration: Calibration

    def verdict(self, text: Column) -> Column:
        """Return a struct of ``score`` (the probability of toxicity) and ``evidence`` (the nearest examples)."""

        def predict(texts: pa.Array) -> tuple:
            predictions = self.examples.value.poll(*self.space.value.vectors(texts))
            raw_scores = np.array([score for score, _ in predictions])
            return self.calibration.probabilities(raw_scores), [
                evidence for _, evidence in predictions
            ]

        return make_text_udf(predict, _PREDICTION_SCHEMA)(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``evidence`` for every row, including duplicates and rows with a null id.

        Texts are not truncated. A null or empty text scores the same as any text without a vocabulary term.
        Evidence is limited to examples that share a vocabulary term with the text. Ties between equally similar
        examples are broken by index order. Other columns are ignored, and empty input returns no rows.
        """
        return annotate_documents(docs, self.verdict(col("text")))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, spec: ToxicitySpec = ToxicitySpec()
) -> ToxicityModel:
    """Fit on a bounded sample of the documents that ``labels`` (``doc_id``, ``label``) marks toxic (1) or clean (0).

    Document frequencies are computed over all of ``docs``. Scores are calibrated on leave-one-out predictions.
    If there are no labelled documents, every text scores 0.5.
    """
    spark = docs.sparkSession
    sample = sample_labelled_documents(
        docs, labels, spec.max_examples, spec.max_example_bytes
    )
    vocabulary = _select_discriminative_terms(sample, spec)
    vectorizer = broadcast_model(
        spark, TfidfVectorizer(vocabulary, _compute_idf(docs, vocabulary))
    )

    def vectorize(texts: pa.Array) -> tuple:
        terms, weights, offsets = vectorizer.value.vectors(texts)
        return to_list_array(terms, offsets), to_list_array(weights, offsets)

    tfidf_udf = make_text_udf(vectorize, "terms array<long>, weights array<double>")
    vectors = materialize(
        sample.select("doc_id", "label", tfidf_udf("text").alias("v")).select(
            "doc_id", "label", "v.*"
        )
    )
    index = broadcast_model(
        spark,
        ExampleIndex(
            _deduplicate_vectors(vectors), len(vocabulary) + 1, spec.neighbours
        ),
    )
    return ToxicityModel(vectorizer, index, _fit_calibration(vectors, index))


@dataclass(frozen=True)
class TfidfVectorizer:
    """Maps texts to L2-normalised TF-IDF vectors. The last dimension pools all OOV terms."""

    vocabulary: pd.Index
    inverse_frequencies: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' sparse vectors as CSR arrays: term indices, weights and row offsets."""
        rows, terms, counts = _count_terms(texts, self.vocabulary)
        weights = (1 + np.log(counts)) * self.inverse_frequencies[terms]
        return (
            terms,
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
            sizes_to_offsets(np.bincount(rows)),
        )


class ExampleIndex:
    """A k-NN index of labelled vectors. Duplicate vectors form one entry and split its neighbour slots evenly."""

    def __init__(self, entries: pa.Table, n_terms: int, n_neighbours: int) -> None:
        terms, weights, offsets = _to_csr_arrays(entries)
        self._index = BlockMaxIndex(terms, weights, offsets, n_terms)
        self._pooled = weights[offsets[1:] - 1]
        self._ids, self._sizes, self._toxic = (
            entries[name].to_numpy() for name in ("doc_id", "size", "toxic")
        )
        self._neighbours = n_neighbours

    def poll(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        held_out_labels: list[int] | None = None,
    ) -> list[tuple[float, list[tuple]]]:
        """Return each vector's toxic vote share and evidence. Pass indexed examples' labels for leave-one-out."""
        predictions, cache = [], {}
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            held_out_label = held_out_labels[row] if held_out_labels else None
            key = (
                terms[start:end].tobytes(),
                weights[start:end].tobytes(),
                held_out_label,
            )
            if key not in cache:
                cache[key] = self._vote(
                    terms[start:end], weights[start:end], held_out_label
                )
            predictions.append(cache[key])
        return predictions

    def _vote(
        self, terms: np.ndarray, weights: np.ndarray, held_out_label: int | None
    ) -> tuple[float, list[tuple]]:
        entries, cosines = self._index.search(terms, weights, self._neighbours + 1)
        sizes = self._sizes[entries]
        toxic_counts = self._toxic[entries]
        if held_out_label is not None:
            sizes[0] -= 1
            toxic_counts[0] -= held_out_label
        slots = np.diff(np.minimum(sizes_to_offsets(sizes), self._neighbours))
        if not slots.any():
            return 0.0, []
        vote_weights = slots / (1 - cosines + _MIN_DISTANCE)
        toxic_rates = toxic_counts / np.maximum(sizes, 1)
        matches = np.flatnonzero(
            (slots > 0) & (cosines > weights[-1] * self._pooled[entries])
        )[:_MAX_EVIDENCE_EXAMPLES]
        evidence = list(
            zip(
                *(
                    values[matches].tolist()
                    for values in (self._ids[entries], cosines, toxic_rates)
                )
            )
        )
        return float(vote_weights @ toxic_rates / vote_weights.sum()), evidence


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return term hashes and row offsets. Each word yields two terms: itself and its stem, to match inflections."""
    words = split_words(texts, ALPHANUMERIC)
    stems = mix64(
        read_leading_bytes(
            words.data, words.starts, np.minimum(words.ends - words.starts, _STEM_BYTES)
        )
    )
    return (
        np.column_stack([words.hashes, stems]).ravel().view(np.int64),
        words.bounds * 2,
    )


def _count_terms(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term counts as (row, dimension, count) arrays. The OOV count starts at 1 to avoid zero vectors."""
    hashes, offsets = _hash_terms(texts)
    dimensions = vocabulary.get_indexer(hashes)
    n_dims = len(vocabulary) + 1
    in_vocab = np.flatnonzero(dimensions >= 0)
    rows = np.searchsorted(offsets, in_vocab, "right") - 1
    oov_cells = np.arange(1, len(texts) + 1) * n_dims - 1
    cells, counts = np.unique(
        np.concatenate([rows * n_dims + dimensions[in_vocab], oov_cells]),
        return_counts=True,
    )
    counts[np.searchsorted(cells, oov_cells)] += np.diff(offsets) - np.bincount(
        rows, minlength=len(texts)
    )
    return cells // n_dims, cells % n_dims, counts


def _select_discriminative_terms(sample: DataFrame, spec: ToxicitySpec) -> pd.Index:
    """Select terms that are much more frequent in toxic examples than in clean ones, by descending G statistic."""

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, offsets = distinct_per_row(*_hash_terms(batch["text"]))
            codes, unique_terms = pd.factorize(terms)
            toxic = np.bincount(
                codes, batch["label"].to_numpy()[offsets_to_row_ids(offsets)]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": unique_terms,
                    "toxic": toxic,
                    "clean": np.bincount(codes) - toxic,
                }
            )

    n_toxic, n_clean = sample.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(lit(n_toxic), lit(n_clean))
    )
    selected = (
        map_texts(sample, count_by_label, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(
            (toxic * n_clean >= spec.min_rate_ratio * clean * n_toxic)
            & (g_statistic >= spec.min_significance)
        )
        .orderBy(g_statistic.desc(), "term")
    )
    return pd.Index([row.term for row in selected.collect()], dtype=np.int64)


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood of two class counts under their observed proportions."""
    return sum(
        when(count > 0, count * log(count / (toxic + clean))).otherwise(0.0)
        for count in (toxic, clean)
    )


def _compute_idf(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each dimension over the whole corpus."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            np.add.at(counts, _count_terms(batch["text"], vocabulary)[1], 1)
        yield pa.record_batch(
            {"dimension": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = map_texts(
        select_id_and_text(docs).select("text"),
        count_docs,
        "dimension long, documents long",
    )
    doc_frequencies = np.zeros(len(vocabulary) + 1)
    for dimension, n_docs in (
        partial_counts.groupBy("dimension").sum("documents").collect()
    ):
        doc_frequencies[dimension] = n_docs
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))


def _deduplicate_vectors(vectors: DataFrame) -> pa.Table:
    """Collect the distinct vectors, sorted by highest-weighted term so that similar vectors share an index block."""
    top_term = element_at(
        "terms", array_position("weights", array_max("weights")).cast("int")
    )
    entries = vectors.groupBy("terms", "weights").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("size"),
        F.sum("label").alias("toxic"),
    )
    sort_keys = [("heaviest", "ascending"), ("doc_id", "ascending")]
    return entries.withColumn("heaviest", top_term).toArrow().sort_by(sort_keys)


def _to_csr_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    return (
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        sizes_to_offsets(terms.value_lengths().to_numpy()),
    )


def _fit_calibration(vectors: DataFrame, index: Broadcast) -> Calibration:
    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = index.value.poll(
                *_to_csr_arrays(pa.table(batch)), batch["label"].to_pylist()
            )
            yield pa.record_batch(
                {
                    "vote": np.array([score for score, _ in predictions]),
                    "label": batch["label"],
                }
            )

    scores = vectors.mapInArrow(score_leave_one_out, "vote double, label int").toArrow()
    scores = scores.sort_by([("vote", "ascending"), ("label", "ascending")])
    return Calibration.fit(scores["vote"].to_numpy(), scores["label"].to_numpy())
