"""Train the span model on annotated texts. Run this module to rebuild the default model."""

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    lit,
    pmod,
    xxhash64,
)

from caseflow.llm.pii.candidates import LOW_CONFIDENCE_GENERATORS, generate_candidates
from caseflow.llm.pii.examples import generate_annotated_examples
from caseflow.llm.pii.features import features
from caseflow.llm.pii.model import DEFAULT_MODEL_FILE, SpanModel, Tree, margin
from caseflow.llm.training import Calibration
from caseflow.runtime import build_session, materialize, new_scratch_path

_CALIBRATION_FOLDS = 4
_THRESHOLDS = np.arange(5, 100, 5) / 100


def fit_span_model(
    annotated: DataFrame,
    n_trees: int = 40,
    depth: int = 4,
    miss_cost: float = 2.0,
    max_calibration_spans: int = 200_000,
) -> SpanModel:
    """Train a classifier for candidate spans from ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A quarter of the texts is held out, and at most ``max_calibration_spans`` of their candidates are collected to the
    driver. These are used to calibrate the margins and select the lowest-cost redaction threshold for each kind, where
    a false negative costs ``miss_cost`` times as much as a false positive.
    """
    span = col("span")
    feature_columns = features(span)
    is_positive = exists(
        "spans", lambda true_span: _span_key(true_span) == _span_key(span)
    )
    candidates = materialize(
        annotated.select(
            "text",
            "spans",
            explode(generate_candidates(col("text"), LOW_CONFIDENCE_GENERATORS)).alias(
                "span"
            ),
        ).select(
            "span",
            array(*feature_columns.values()).alias("features"),
            coalesce(is_positive, lit(False)).cast("int").alias("label"),
            (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias("held_out"),
        )
    )
    training = candidates.filter(~col("held_out")).select(
        array_to_vector("features").alias("features"), "label"
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=10, seed=0
    )
    trees = _export_trees(
        annotated.sparkSession, classifier.fit(training), list(feature_columns)
    )

    held_out = (
        candidates.filter("held_out")
        .orderBy(xxhash64("span"))
        .limit(max_calibration_spans)
    )
    scored = held_out.select(span["kind"], margin(trees, span), "label").toArrow()
    kinds, margins, labels = (column.to_numpy() for column in scored.columns)
    calibration = Calibration.fit(margins, labels)
    probabilities = calibration.probabilities(margins)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in sorted(set(kinds))
    }
    return SpanModel(trees, calibration, thresholds)


def _span_key(span: Column) -> Column:
    return concat_ws(":", span["kind"], span["start"], span["end"])


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold. Ties go to the one closest to the optimum under perfect calibration."""
    redacted = probabilities[:, None] >= _THRESHOLDS
    costs = redacted[labels == 0].sum(axis=0) + miss_cost * (~redacted)[
        labels == 1
    ].sum(axis=0)
    return float(
        _THRESHOLDS[np.lexsort((np.abs(_THRESHOLDS - 1 / (1 + miss_cost)), costs))[0]]
    )


def _export_trees(
    spark: SparkSession, model: GBTClassificationModel, feature_names: list[str]
) -> list[Tree]:
    """Save the model and read its trees back from Parquet, scaling leaf values by each tree's weight."""
    model_path = new_scratch_path(spark, "booster")
    model.save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }

    def build_subtree(tree_id: int, weight: float, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return round(weight * node.prediction, 3)
        left = build_subtree(tree_id, weight, node.leftChild)
        right = build_subtree(tree_id, weight, node.rightChild)
        threshold = node.split.leftCategoriesOrThreshold[0]
        return (
            left
            if left == right
            else [feature_names[node.split.featureIndex], threshold, left, right]
        )

    return [
        build_subtree(tree_id, weight, 0)
        for tree_id, weight in enumerate(model.treeWeights)
    ]


if __name__ == "__main__":
    fit_span_model(
        generate_annotated_examples(build_session(), count=24_000, seed=0)
    ).save(DEFAULT_MODEL_FILE)
