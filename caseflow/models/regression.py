"""Linear and logistic regression of a target on any subset of a matrix's features."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from caseflow.features.encoding import DesignMatrix
from caseflow.features.matrix import FeatureMatrix
from caseflow.functions.columns import column
from caseflow.models.fits import LOGIT, Fit, fit_least_squares
from caseflow.models.logistic import (
    TrialEvaluator,
    maximum_likelihood_solver,
    measure_on_spark,
    find_separating_indicators,
)
from caseflow.models.passes import Solver, run_solver, combine_solvers
from caseflow.models.pruning import CORRELATED, DEPENDENT, prune_design
from caseflow.models.sparse_correlation import correlated_pairs
from caseflow.models.summary import MatrixSummary, summarize, summarize_groups
from caseflow.models.wide import least_squares as wide_least_squares
from caseflow.models.wide import logistic as wide_logistic
from caseflow.models.wide.design import WideSummary, is_wide, summarize_wide
from caseflow.models.wide.label_graph import DEFAULT_BUDGET, Budget
from caseflow.models.wide.rank import find_dependent_columns
from caseflow.runtime import local_table


class Regression:
    """Regression of one target over fixed rows. Least squares needs only the summary; logistic fits rescan the rows.

    Args:
        names: The feature names, matching the summary's columns from index 1.
        summary: The summary of the rows.
        target: The target's column index in the summary.
        measure_rows: Evaluates trials in one pass over the rows. Required only for a binary target.
        group: Identifies this regression's rows when several regressions share the same passes.

    Attributes:
        separating: The indicator features that each separate the classes, so that no logistic estimate exists.
    """

    def __init__(
        self,
        names: Sequence[str],
        summary: MatrixSummary,
        target: int,
        measure_rows: TrialEvaluator | None = None,
        group: int = 0,
    ) -> None:
        self.names = tuple(names)
        self.summary = summary
        self.measure_rows = measure_rows
        self._target = target
        self._group = group
        self._columns = {name: index for index, name in enumerate(names, start=1)}
        self._logits: dict[tuple[str, ...], Fit] = {}
        if len(self._columns) != len(names):
            raise ValueError("feature names must be unique")
        separating_mask = (
            find_separating_indicators(summary, target)[1:] if self.is_binary else ()
        )
        self.separating = {
            name
            for name, is_separating in zip(names, separating_mask, strict=False)
            if is_separating
        }

    @property
    def is_binary(self) -> bool:
        """Whether the target contains only 0 and 1."""
        return self.summary.is_binary(self._target)

    def may_be_logistic(self, features: Sequence[str]) -> bool:
        """Return False if the summary rules out a logistic estimate, or True if deciding requires scanning the rows."""
        return self.is_binary and self.separating.isdisjoint(features)

    def prune(self, cutoff: float, tolerance: float) -> dict[str, str]:
        """Return the features to drop before fitting, each mapped to ``correlated`` or ``dependent``."""
        return prune_design(self.names, self.summary, cutoff, tolerance)

    def ols(self, features: Sequence[str]) -> Fit:
        """Fit by ordinary least squares."""
        return fit_least_squares(
            self.summary, {name: self._columns[name] for name in features}, self._target
        )

    def logit(self, features: Sequence[str]) -> Fit:
        """Fit by logistic regression."""
        if not self.is_binary:
            raise ValueError("a logistic fit needs a target of 0 and 1")
        return run_solver(self._seek_logit(tuple(features), ()), self.measure_rows)

    def auto(self, features: Sequence[str]) -> Fit:
        """Fit by logistic regression if a unique finite estimate exists, else by least squares."""
        return run_solver(self.seek_auto(features), self.measure_rows)

    def seek_auto(
        self, features: Sequence[str], speculative_fits: Iterable[Fit] = ()
    ) -> Solver[Fit]:
        """Return the solver for ``auto``. If it scans the rows, ``speculative_fits`` are solved in the same passes."""
        fit = yield from self._seek_logit(tuple(features), speculative_fits)
        return fit if fit.converged else self.ols(features)

    def reason(self, features: Sequence[str]) -> str:
        """Return the reason for the model ``auto`` selects: ``converged``, ``no_convergence`` or ``not_binary``."""
        if not self.is_binary:
            return "not_binary"
        return "converged" if self.logit(features).converged else "no_convergence"

    def _seek_logit(
        self, features: tuple[str, ...], speculative_fits: Iterable[Fit]
    ) -> Solver[Fit]:
        unsolved = Fit.unsolved(LOGIT, features, self.summary.n_rows)
        if not self.may_be_logistic(features):
            return unsolved
        if features not in self._logits:
            initial_fits = {features: unsolved} | {
                fit.features: fit for fit in speculative_fits
            }
            fits = yield from combine_solvers(
                self._seek(initial_fits[names])
                for names in initial_fits
                if names not in self._logits
            )
            self._logits |= {fit.features: fit for fit in fits}
        return self._logits[features]

    def _seek(self, initial_fit: Fit) -> Solver[Fit]:
        columns = [0, *(self._columns[name] for name in initial_fit.features)]
        return maximum_likelihood_solver(
            self.summary, columns, self._target, initial_fit, self._group
        )


class WideRegression(Regression):
    """A regression backed by a sparse factor, giving the same results without allocating any array of size width².

    Args:
        matrix: The feature matrix.
        summary: The summary of the matrix.
        target: The target's column name in the matrix and its column index in the summary.
        find_correlated: Given a cutoff, returns the features that are highly correlated with an earlier one.
    """

    def __init__(
        self,
        matrix: FeatureMatrix,
        summary: WideSummary,
        target: tuple[str, int],
        find_correlated: Callable[[float], set[str]],
    ) -> None:
        super().__init__(matrix.names, summary, target[1])
        self._matrix = matrix
        self._target_name = target[0]
        self._find_correlated = find_correlated
        self._latest_logit = Fit.unsolved(LOGIT, [""], summary.n_rows)

    def prune(self, cutoff: float, tolerance: float) -> dict[str, str]:
        correlated = self._find_correlated(cutoff)
        remaining = [name for name in self.names if name not in correlated]
        columns = [0, *(self._columns[name] for name in remaining)]
        dropped_indices, _ = find_dependent_columns(
            self.summary.factor, columns, tolerance, protected=1
        )
        pruned = {name: CORRELATED for name in self.names if name in correlated}
        return pruned | {
            remaining[index - 1]: DEPENDENT for index in reversed(dropped_indices)
        }

    def ols(self, features: Sequence[str]) -> Fit:
        columns = {name: self._columns[name] for name in features}
        return wide_least_squares.least_squares(self.summary, columns, self._target)

    def narrowed(self, features: Sequence[str]) -> Regression:
        """Return a regression restricted to the given features, with a recomputed summary."""
        return prepare_regressions(
            self._matrix.restrict(features), [self._target_name]
        )[self._target_name]

    def _seek_logit(
        self, features: tuple[str, ...], speculative_fits: Iterable[Fit]
    ) -> Solver[Fit]:
        """Fit a logistic model in its own passes, warm-starting from the previous fit's estimates."""
        yield from ()
        if not self.may_be_logistic(features):
            return Fit.unsolved(LOGIT, features, self.summary.n_rows)
        if features != self._latest_logit.features:
            initial_fit = wide_logistic.approximate_refit(self._latest_logit, features)
            columns = [0, *(self._columns[name] for name in features)]
            self._latest_logit = wide_logistic.fit_maximum_likelihood(
                self.summary, columns, self._target, initial_fit
            )
        return self._latest_logit


def prepare_regressions(
    matrix: FeatureMatrix, targets: Sequence[str], budget: Budget = DEFAULT_BUDGET
) -> dict[str, Regression]:
    """Prepare a regression per target column, sharing one summary of the rows where no target is null.

    Logistic fits and wide matrices require several scans, so the matrix should be materialized. ``budget`` limits
    how much of a wide matrix may be held in memory.
    """
    for target in targets:
        matrix = _drop_null_targets(matrix, target)
    target_indices = {
        target: index
        for index, target in enumerate(targets, start=len(matrix.names) + 1)
    }
    if is_wide(matrix):
        summary, find_correlated = summarize_wide(matrix, targets, budget), cache(
            partial(_find_correlated_features, matrix)
        )
        return {
            target[0]: WideRegression(matrix, summary, target, find_correlated)
            for target in target_indices.items()
        }
    summary, measure_rows = summarize(matrix, targets), partial(
        measure_on_spark, matrix, targets
    )
    return {
        target: Regression(matrix.names, summary, index, measure_rows)
        for target, index in target_indices.items()
    }


def prepare_regressions_per_target(
    matrix: FeatureMatrix, targets: Sequence[str]
) -> dict[str, Regression]:
    """Prepare a regression for each of a few target columns, over all rows where that target is not null.

    One pass summarises the rows grouped by their targets' null pattern. Each target then merges the summaries of
    the patterns in which it is present.
    """
    width = len(matrix.names)

    def fill_null_targets(df: DataFrame) -> FeatureMatrix:
        return matrix.with_rows(
            df.withColumns({name: coalesce(column(name), lit(0)) for name in targets})
        )

    presence_mask = concat(
        *(column(target).isNotNull().cast("int").cast("string") for target in targets)
    )
    summary_table = summarize_groups(
        fill_null_targets(matrix.rows.withColumn("_has", presence_mask)),
        targets,
        "_has",
    ).toArrow()
    summaries_by_mask = {
        mask: MatrixSummary.from_record(record)
        for mask, record in zip(
            summary_table["group"].to_pylist(), summary_table["summary"]
        )
    }
    regressions = {}
    for target_index, target in enumerate(targets):
        target_summaries = (
            group_summary
            for mask, group_summary in summaries_by_mask.items()
            if mask[target_index] == "1"
        )
        summary = reduce(
            MatrixSummary.merge,
            target_summaries,
            MatrixSummary.empty(1 + width + len(targets)),
        )
        measure_rows = partial(
            measure_on_spark,
            fill_null_targets(_drop_null_targets(matrix, target).rows),
            targets,
        )
        regressions[target] = Regression(
            matrix.names, summary, 1 + width + target_index, measure_rows
        )
    return regressions


def build_model_table(
    spark: SparkSession, fits: Mapping[str, Fit], reasons: Mapping[str, str]
) -> DataFrame:
    """Return one row per ``label`` with its model type, selection reason, fit metrics and least significant feature."""
    return local_table(
        spark,
        [
            (label, fit.model, reasons[label], fit.n_rows, *fit.measures())
            for label, fit in fits.items()
        ],
        "label string, model string, reason string, n_rows bigint, log_likelihood double, "
        "aic double, r_squared double, worst_term string, worst_p double",
    )


def _drop_null_targets(matrix: FeatureMatrix, target: str) -> FeatureMatrix:
    return matrix.with_rows(matrix.rows.filter(column(target).isNotNull()))


def _find_correlated_features(matrix: FeatureMatrix, cutoff: float) -> set[str]:
    pairs_df = correlated_pairs(
        DesignMatrix.of(FeatureMatrix(matrix.rows, matrix.names)), cutoff
    )
    return set(
        pairs_df.select("feature_b").distinct().toArrow()["feature_b"].to_pylist()
    )
