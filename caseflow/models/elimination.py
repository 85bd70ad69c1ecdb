"""Backward elimination: prune features, then drop the least significant one and refit until all are significant."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import islice
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from caseflow.features.matrix import FeatureMatrix
from caseflow.models.fits import OLS, Fit, build_coefficient_table, defined
from caseflow.models.passes import Solver, run_solver
from caseflow.models.pruning import CORRELATION_CUTOFF, RANK_TOLERANCE
from caseflow.models.regression import Regression, WideRegression, build_model_table
from caseflow.models.wide.design import DENSE_WIDTH
from caseflow.models.wide.least_squares import iter_least_significant
from caseflow.runtime import local_table

# Limits on speculative logistic refits: how many share each data pass, and how many values they aggregate in total.
_LOOKAHEAD = 24
_LOOKAHEAD_CELLS = 2**20

# Refitting least squares from scratch takes cubic time, so wider models are derived from the previous fit.
_REFIT_WIDTH = 128


@dataclass(frozen=True)
class EliminationThresholds:
    """Thresholds for dropping a feature.

    Attributes:
        correlation: Drop a feature whose absolute correlation with one earlier in name order is at least this.
        rank_tolerance: Singular values up to this count as 0 when detecting linearly dependent features.
        significance: Drop the least significant feature if its p-value exceeds this.
    """

    correlation: float = CORRELATION_CUTOFF
    rank_tolerance: float = RANK_TOLERANCE
    significance: float = 0.05


DEFAULT_THRESHOLDS = EliminationThresholds()


@dataclass(frozen=True)
class EliminationCandidate:
    """The least significant term of one fit, and whether it was dropped."""

    model: str
    n_features: int
    term: str
    p_value: float | None
    dropped: bool


@dataclass(frozen=True)
class EliminationResult:
    """The history and final fit of a backward elimination.

    Attributes:
        pruned: The features dropped before the first fit, each mapped to ``correlated`` or ``dependent``.
        candidates: The least significant term of each fit, in order.
        fit: The final fit, which is intercept-only if every feature was dropped.
        reason: Why a logistic model was or was not used for the final fit.
    """

    pruned: dict[str, str]
    candidates: list[EliminationCandidate]
    fit: Fit
    reason: str


@dataclass(frozen=True)
class EliminationReport:
    """Elimination results for several targets, as DataFrames whose first column is the target's ``label``."""

    coefficients: DataFrame
    models: DataFrame
    pruned: DataFrame
    trace: DataFrame

    def named(self, matrix: FeatureMatrix) -> Self:
        """Return a copy of the report that uses the matrix's original feature names."""
        feature_cols = {
            "coefficients": "term",
            "models": "worst_term",
            "pruned": "feature",
            "trace": "term",
        }
        return type(self)(
            **{
                table: matrix.named(getattr(self, table), name)
                for table, name in feature_cols.items()
            }
        )


def run_backward_elimination(
    regression: Regression, thresholds: EliminationThresholds = DEFAULT_THRESHOLDS
) -> EliminationResult:
    """Run backward elimination, choosing between logistic regression and least squares at each refit.

    Pruning runs only once, because dropping features neither changes correlations nor breaks full rank.
    """
    return (
        _eliminate_wide if isinstance(regression, WideRegression) else eliminate_dense
    )(regression, thresholds)


def eliminate_dense(
    regression: Regression, thresholds: EliminationThresholds
) -> EliminationResult:
    """Run backward elimination on a dense summary. Starts no Spark job itself, so it can run inside a task."""
    return run_solver(
        elimination_solver(regression, thresholds), regression.measure_rows
    )


def elimination_solver(
    regression: Regression, thresholds: EliminationThresholds
) -> Solver[EliminationResult]:
    """Return the solver used by ``eliminate_dense``, which can share data passes with other regressions."""
    pruned = regression.prune(thresholds.correlation, thresholds.rank_tolerance)
    return (yield from _elimination_rounds_solver(regression, pruned, thresholds))


def _eliminate_wide(
    regression: WideRegression, thresholds: EliminationThresholds
) -> EliminationResult:
    """Run backward elimination on a wide regression, deriving least-squares refits by downdating.

    Once few enough features remain and the model may be logistic, switch to the dense solver to share data passes.
    """
    pruned = regression.prune(thresholds.correlation, thresholds.rank_tolerance)
    candidates = []
    remaining = dict.fromkeys(name for name in regression.names if name not in pruned)
    while len(remaining) > DENSE_WIDTH or not regression.may_be_logistic(remaining):
        fit = regression.auto(tuple(remaining))
        separating = regression.separating.intersection(remaining)
        if not remaining or (candidates and not candidates[-1].dropped):
            return EliminationResult(
                pruned, candidates, fit, regression.reason(fit.features)
            )
        for term, p_value in (
            iter_least_significant(fit)
            if fit.model == OLS and fit.converged
            else [fit.weakest()]
        ):
            is_significant = p_value <= thresholds.significance
            candidates.append(
                EliminationCandidate(
                    fit.model,
                    len(remaining),
                    term,
                    defined(p_value),
                    not is_significant,
                )
            )
            if not is_significant:
                del remaining[term]
                separating.discard(term)
            if is_significant or (regression.is_binary and not separating):
                break
    dense_regression = regression.narrowed(list(remaining))
    result = run_solver(
        _elimination_rounds_solver(dense_regression, pruned, thresholds),
        dense_regression.measure_rows,
    )
    return replace(result, candidates=candidates + result.candidates)


def _elimination_rounds_solver(
    regression: Regression, pruned: dict[str, str], thresholds: EliminationThresholds
) -> Solver[EliminationResult]:
    fit = yield from regression.seek_auto(
        [name for name in regression.names if name not in pruned]
    )
    candidates = []
    while fit.features:
        term, p_value = fit.weakest()
        is_significant = p_value <= thresholds.significance
        candidates.append(
            EliminationCandidate(
                fit.model, len(fit.features), term, defined(p_value), not is_significant
            )
        )
        if is_significant:
            break
        lookahead = min(_LOOKAHEAD, 1 + _LOOKAHEAD_CELLS // len(fit.features) ** 2)
        fit = fit.without(term)
        if (
            regression.may_be_logistic(fit.features)
            or not fit.converged
            or len(fit.features) <= _REFIT_WIDTH
        ):
            speculative_fits = islice(
                _speculative_refits(fit, thresholds.significance), lookahead
            )
            fit = yield from regression.seek_auto(fit.features, speculative_fits)
    final_fit = yield from regression.seek_auto(fit.features)
    return EliminationResult(
        pruned, candidates, final_fit, regression.reason(fit.features)
    )


def build_elimination_report(
    spark: SparkSession, results: Mapping[str, EliminationResult]
) -> EliminationReport:
    """Build the report DataFrames from elimination results keyed by target label."""
    fits = {label: result.fit for label, result in results.items()}
    pruned_rows = [
        (label, *item)
        for label, result in results.items()
        for item in result.pruned.items()
    ]
    trace_rows = [
        (label, round_no, *vars(candidate).values())
        for label, result in results.items()
        for round_no, candidate in enumerate(result.candidates, start=1)
    ]
    return EliminationReport(
        build_coefficient_table(spark, fits),
        build_model_table(
            spark, fits, {label: result.reason for label, result in results.items()}
        ),
        local_table(spark, pruned_rows, "label string, feature string, reason string"),
        local_table(
            spark,
            trace_rows,
            "label string, round_no int, model string, n_features int, term string, p_value double, dropped boolean",
        ),
    )


def report_feature_status(
    matrix: FeatureMatrix, result: EliminationResult
) -> DataFrame:
    """Return each feature's status: ``correlated``, ``dependent``, ``eliminated`` (with round and p-value) or ``kept``."""
    statuses = {name: (reason, None, None) for name, reason in result.pruned.items()}
    for round_no, candidate in enumerate(result.candidates, start=1):
        if candidate.dropped:
            statuses[candidate.term] = ("eliminated", round_no, candidate.p_value)
    rows = [
        (name, position, *statuses.get(name, ("kept", None, None)))
        for position, name in enumerate(matrix.names, 1)
    ]
    schema = "feature string, position int, fate string, round_no int, p_value double"
    return matrix.named(local_table(matrix.rows.sparkSession, rows, schema), "feature")


def _speculative_refits(fit: Fit, significance: float) -> Iterator[Fit]:
    """Yield a derived fit and the refits likely to follow it. A misprediction affects only run time, not the result."""
    yield fit
    while fit.features:
        term, p_value = fit.weakest()
        if p_value <= significance:
            return
        fit = fit.without(term)
        yield fit
