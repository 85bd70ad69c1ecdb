"""Persist a fitted model with its encoding, score cases with it, and evaluate the scores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    exp,
    isnull,
    lit,
    try_divide,
    when,
)

from caseflow.features.kinds import NUMERIC, cast_number, parse_date_columns
from caseflow.features.vocabulary import Catalogue
from caseflow.functions.columns import column
from caseflow.functions.numbers import finite_or_zero
from caseflow.models.fits import LOGIT, Fit
from caseflow.operators.ordering import OrderedGroups
from caseflow.runtime import local_table, materialize
from caseflow.sources.store import TableStore

_MODEL_NAME = "model"


@dataclass(frozen=True)
class ScoringModel:
    """A self-contained model for scoring. Labels are stored in a DataFrame, so their cardinality is unbounded.

    Attributes:
        model: ``ols`` or ``logit``.
        intercept: The intercept.
        slopes: The coefficient of each numeric attribute.
        catalogue: The attribute kinds and labels seen in training. Each entry has a ``coefficient``, which is 0 if
            the entry is not a model term.
        date_forms: The date formats of text attributes, in addition to the standard ones.
    """

    model: str
    intercept: float
    slopes: Mapping[str, float]
    catalogue: Catalogue
    date_forms: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def of_fit(cls, fit: Fit, names: Sequence[str], catalogue: Catalogue) -> Self:
        """Build a scoring model from a fit and its catalogue. ``names`` are the feature names in catalogue order."""
        if not fit.converged:
            raise ValueError("the fit has no unique estimate to score with")
        intercept, *estimates = fit.coefficients.tolist()
        positions = {name: position for position, name in enumerate(names, start=1)}
        estimates_by_position = {
            positions[name]: estimate
            for name, estimate in zip(fit.features, estimates, strict=True)
        }
        slopes, last_position = {}, 0
        for name, width in catalogue.widths.items():
            last_position += width
            if catalogue.kinds[name] == NUMERIC:
                slopes[name] = estimates_by_position.get(last_position, 0.0)
        coefficients_df = local_table(
            catalogue.entries.sparkSession,
            estimates_by_position.items(),
            "position bigint, coefficient double",
        )
        entries_df = catalogue.entries.join(coefficients_df, "position", "left").fillna(
            {"coefficient": 0.0}
        )
        return cls(fit.model, intercept, slopes, replace(catalogue, entries=entries_df))

    @classmethod
    def load(cls, store: TableStore) -> Self:
        """Load a model written by ``save``."""
        version = store.current()
        metadata = dict(version.notes[_MODEL_NAME])
        return cls(
            catalogue=Catalogue(
                version.read(_MODEL_NAME),
                metadata.pop("kinds"),
                metadata.pop("n_labels"),
            ),
            **metadata
        )

    def save(self, store: TableStore) -> None:
        """Write the labels and coefficients to the ``model`` table, and the remaining fields to the store's notes."""
        state = {**vars(self), **vars(self.catalogue)}
        del state["catalogue"]
        with store.update() as update:
            update.replace(_MODEL_NAME, state.pop("entries"))
            update.notes[_MODEL_NAME] = state

    def score(self, cases_df: DataFrame) -> DataFrame:
        """Add the columns ``model``, ``prediction`` and ``unseen`` (attributes whose label was not seen in training).

        The prediction is a probability for a logistic model and the unclipped fitted value otherwise. Attributes
        with ``date_forms`` are returned as timestamps.
        """
        joined_df, effects = self.catalogue.look_up(
            parse_date_columns(cases_df, self.date_forms), "coefficient"
        )
        numeric_terms = (
            finite_or_zero(cast_number(cases_df.schema[name])) * slope
            for name, slope in self.slopes.items()
        )
        label_terms = (coalesce(effect, lit(0.0)) for effect in effects.values())
        linear_predictor = sum([*numeric_terms, *label_terms], lit(self.intercept))
        unseen_attributes = (
            when(isnull(effect), name) for name, effect in effects.items()
        )
        score_columns = {
            "model": lit(self.model),
            "prediction": (
                1 / (1 + exp(-linear_predictor))
                if self.model == LOGIT
                else linear_predictor
            ),
            "unseen": array_compact(array(*unseen_attributes).cast("array<string>")),
        }
        return joined_df.withColumns(score_columns).drop(*effects.values())


def evaluate_scores(scored_df: DataFrame, target: str, group: str) -> DataFrame:
    """Compute the mean binary target, mean ``prediction``, Brier score and exact AUC for each group.

    The AUC uses a cumulative count of negative cases ordered by prediction, which avoids pairwise comparisons.
    """
    class_counts_df = materialize(
        scored_df.groupBy(column(group), "prediction").agg(
            count_if(column(target) == 1).alias("positives"),
            count_if(column(target) == 0).alias("negatives"),
        )
    )
    prediction = col("prediction")
    positives = col("positives")
    negatives = col("negatives")
    ordered_groups = OrderedGroups(class_counts_df, [group], ["prediction"])
    ranked_df = ordered_groups.with_columns(
        {"beaten": ordered_groups.running_total(negatives) - negatives / 2}
    )
    n_cases = F.sum(positives + negatives)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return ranked_df.groupBy(column(group)).agg(
        n_cases.alias("n_cases"),
        (F.sum(positives) / n_cases).alias("actual_rate"),
        (F.sum(prediction * (positives + negatives)) / n_cases).alias("avg_prediction"),
        (
            F.sum(positives * (1 - prediction) ** 2 + negatives * prediction**2)
            / n_cases
        ).alias("brier"),
        try_divide(F.sum(positives * col("beaten")), n_pairs).alias("auc"),
    )
