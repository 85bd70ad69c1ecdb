"""Shared classifier training utilities: bounded sampling of labelled documents and score calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from caseflow.llm.corpus import select_id_and_text
from caseflow.runtime import materialize


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents by id hash, up to ``max_rows`` rows and ``max_bytes`` of untruncated text in total.

    ``labels`` has ``doc_id`` and ``label``; the result has ``doc_id``, ``text`` and ``label``. Labels other than 0
    and 1 are ignored, null texts are treated as empty, texts are deduplicated, and conflicting labels resolve to 1.
    Sampling is independent of text length, except that any single text larger than ``max_bytes`` is dropped.
    """
    docs = select_id_and_text(docs).fillna({"text": ""})
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    sample = materialize(
        docs.join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    sizes = (
        sample.select(id_hash.alias("draw"), octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) > max_bytes
    ]
    return (
        sample.filter(id_hash < int(over_limit[0])) if len(over_limit) else sample
    ).select("doc_id", "text", "label")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from raw scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on held-out scores. Targets are smoothed to keep the coefficients finite under perfect separation."""
        n_positive = np.count_nonzero(labels == 1)
        n_negative = np.count_nonzero(labels == 0)
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([scores, np.ones(len(scores))])

        def log_loss(coefs: np.ndarray) -> float:
            logits = design @ coefs
            return float(np.sum(np.logaddexp(0, logits) - targets * logits))

        coefs = np.zeros(2)
        while True:
            fitted = sigmoid(design @ coefs)
            step = np.linalg.pinv(design.T * (fitted * (1 - fitted)) @ design) @ (
                design.T @ (targets - fitted)
            )
            previous_loss = log_loss(coefs)
            while log_loss(coefs + step) > previous_loss:
                step /= 2
            coefs = coefs + step
            if previous_loss - log_loss(coefs) < 1e-9:
                return cls(*coefs.tolist())

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to probabilities."""
        return sigmoid(self.slope * scores + self.intercept)
