"""Naive in-memory reference implementations of feature pruning, regression and backward elimination."""

import math
from dataclasses import dataclass
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd

NODES, WEIGHTS = np.polynomial.legendre.leggauss(120)


def t_two_sided_p_value(statistic: float, dof: float) -> float:
    """Return the two-sided Student's t p-value by numerically integrating cos^(dof - 1)."""
    if math.isinf(dof):
        return 2 * NormalDist().cdf(-abs(statistic))

    def integrate_tail(start: float) -> float:
        half_width = (min(math.pi / 2, start + 12 / math.sqrt(dof)) - start) / 2
        return (
            half_width * WEIGHTS @ np.cos(start + half_width * (NODES + 1)) ** (dof - 1)
        )

    return integrate_tail(math.atan(abs(statistic) / math.sqrt(dof))) / integrate_tail(
        0
    )


def t_critical(dof: float) -> float:
    """Return the critical t value for a 95% confidence interval, found by bisection."""
    low, high = 1.0, 13.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if t_two_sided_p_value(mid, dof) > 0.05 else (low, mid)
    return high


@dataclass
class ReferenceFit:
    """A fitted regression model. ``terms`` has one row for the intercept and one per feature."""

    model: str
    n_rows: int
    terms: pd.DataFrame
    degrees: float
    log_likelihood: float
    r_squared: float

    def rows(self, *column_names: str) -> list[tuple]:
        """Return the selected columns of the coefficient table as tuples, each starting with the term name."""
        margin = self.terms.std_error * (
            t_critical(self.degrees) if "ci_low" in column_names else 0
        )
        table = self.terms.assign(
            model=self.model,
            n_cases=self.n_rows,
            p_value=[self.p_value(term) for term in self.terms.index],
            ci_low=self.terms.coefficient - margin,
            ci_high=self.terms.coefficient + margin,
        )
        return list(table[list(column_names)].itertuples(name=None))

    def p_value(self, term: str) -> float:
        return max(t_two_sided_p_value(self.terms.statistic[term], self.degrees), 1e-9)

    def weakest(self) -> str:
        abs_statistics = self.terms.statistic.drop("const").abs()
        return min(abs_statistics.index[abs_statistics <= abs_statistics.min() + 1e-9])


def _design(features: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    design = np.column_stack([np.ones(len(features)), features.to_numpy(float)])
    scale = np.abs(design).max(axis=0)
    return design / scale, scale


def _build_coefficient_table(
    features: pd.DataFrame,
    weights: np.ndarray,
    covariance: np.ndarray,
    scale: np.ndarray,
) -> pd.DataFrame:
    std_errors = np.sqrt(np.diag(covariance))
    table = {
        "coefficient": weights / scale,
        "std_error": std_errors / scale,
        "statistic": weights / std_errors,
    }
    return pd.DataFrame(table, index=["const", *features.columns])


def ols(features: pd.DataFrame, target: pd.Series) -> ReferenceFit:
    (design, scale), y = _design(features), target.to_numpy(float)
    pinv = np.linalg.pinv(design)
    n_rows, dof = len(y), len(y) - design.shape[1]
    rss = np.sum((y - design @ (pinv @ y)) ** 2)
    terms = _build_coefficient_table(
        features, pinv @ y, pinv @ pinv.T * rss / dof, scale
    )
    log_likelihood = -n_rows / 2 * (math.log(2 * math.pi * rss / n_rows) + 1)
    return ReferenceFit(
        "ols", n_rows, terms, dof, log_likelihood, 1 - rss / (n_rows * y.var())
    )


def logit(features: pd.DataFrame, target: pd.Series) -> ReferenceFit | None:
    """Fit a logit by Newton's method. Return None unless it converges in 25 iterations (separated classes don't)."""
    (design, scale), y = _design(features), target.to_numpy(float)
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probability = (1 + np.tanh(design @ weights / 2)) / 2
        fisher_information = design.T * (probability * (1 - probability)) @ design
        if np.linalg.matrix_rank(fisher_information) < len(weights):
            return None
        step = np.linalg.solve(fisher_information, design.T @ (y - probability))
        weights += step
        if np.abs(step).max() < 1e-10:
            log_likelihood = np.log(
                np.where(y == 1, probability, 1 - probability)
            ).sum()
            null_log_likelihood = np.log(np.where(y == 1, y.mean(), 1 - y.mean())).sum()
            terms = _build_coefficient_table(
                features, weights, np.linalg.inv(fisher_information), scale
            )
            return ReferenceFit(
                "logit",
                len(y),
                terms,
                math.inf,
                log_likelihood,
                1 - log_likelihood / null_log_likelihood,
            )
    return None


def auto(features: pd.DataFrame, target: pd.Series) -> ReferenceFit:
    return (logit(features, target) if target.isin([0, 1]).all() else None) or ols(
        features, target
    )


def rank(df: pd.DataFrame) -> int:
    return int((np.linalg.svd(df.to_numpy(float), compute_uv=False) > 0.1).sum())


def find_correlated_columns(df: pd.DataFrame) -> set[str]:
    values = {name: df[name].to_numpy(float) for name in df.columns}

    def is_correlated(a: str, b: str) -> bool:
        both_present = ~np.isnan(values[a] + values[b])
        pair = np.array([values[a][both_present], values[b][both_present]])
        if pair.shape[1] < 2 or np.ptp(pair, axis=1).min() == 0:
            return False
        r = np.corrcoef(pair)[0, 1]
        return abs(r) >= 0.4 and r < 1 - 1e-9

    return {
        b for b in df.columns if any(a < b and is_correlated(a, b) for a in df.columns)
    }


def trace_rank_pruning(
    df: pd.DataFrame, n_protected: int = 0
) -> dict[str, tuple[bool, bool, bool]]:
    """Return (redundant, examined, dropped) flags for each unprotected column."""
    trace, remaining_cols, stopped, initial_rank = {}, list(df.columns), False, rank(df)
    for name in reversed(df.columns[n_protected:]):
        stopped = stopped or rank(df[remaining_cols]) == len(remaining_cols)
        redundant = rank(df.drop(columns=name)) == initial_rank
        trace[name] = (redundant, not stopped, redundant and not stopped)
        remaining_cols = [
            other for other in remaining_cols if other != name or not trace[name][2]
        ]
    return trace


def prune(features: pd.DataFrame) -> pd.DataFrame:
    features = features.drop(columns=find_correlated_columns(features))
    with_intercept = pd.concat(
        [pd.Series(1.0, features.index, name="ones"), features], axis=1
    )
    return features.drop(
        columns=[
            name
            for name, flags in trace_rank_pruning(with_intercept, 1).items()
            if flags[2]
        ]
    )


def eliminate(
    features: pd.DataFrame, target: pd.Series
) -> tuple[ReferenceFit, list[tuple]]:
    """Return the final fit and a trace of (step, model, feature count, least significant term, p-value, dropped)."""
    features, trace = prune(features), []
    fit = auto(features, target)
    while len(features.columns):
        term = fit.weakest()
        dropped = bool(fit.p_value(term) > 0.05)
        trace.append(
            (
                len(trace) + 1,
                fit.model,
                len(features.columns),
                term,
                fit.p_value(term),
                dropped,
            )
        )
        if not dropped:
            break
        features = features.drop(columns=term)
        fit = auto(features, target)
    return fit, trace


def encode(
    cases: pd.DataFrame,
    feature_cols: list[str],
    categorical_cols: set[str],
    train_df: pd.DataFrame,
) -> pd.DataFrame:
    """Encode numeric columns, and one-hot encode categorical columns using the categories in ``train_df``."""
    features = {}
    for name in feature_cols:
        if name in categorical_cols:
            for category in sorted(set(train_df[name].fillna("None")))[:-1]:
                features[f"{name}_oh_{category}"] = (
                    cases[name].fillna("None") == category
                ).astype(float)
        else:
            x = np.nan_to_num(
                pd.to_numeric(cases[name], errors="coerce").astype(float),
                posinf=0,
                neginf=0,
            )
            features[name] = np.where(np.abs(x - np.trunc(x)) < 0.3, np.trunc(x), x)
    return pd.DataFrame(features, index=cases.index)


def predict(fit: ReferenceFit, features: pd.DataFrame) -> pd.Series:
    weights = fit.terms.coefficient
    linear_predictor = sum(
        features.assign(const=1.0)[term] * weight for term, weight in weights.items()
    )
    return (
        1 / (1 + np.exp(-linear_predictor))
        if fit.model == "logit"
        else linear_predictor
    )


def classes_overlap(design: np.ndarray, target: np.ndarray) -> bool:
    """Return whether a small integer design matrix has a unique finite logit MLE, by testing every edge of its cone."""
    signed_rows = np.unique(design * (2 * target[:, None] - 1), axis=0)
    n_cols = signed_rows.shape[1]
    if np.linalg.matrix_rank(signed_rows) < n_cols:
        return False
    faces = signed_rows[
        np.array(list(combinations(range(len(signed_rows)), n_cols - 1)))
    ]
    normals = [
        (-1) ** index * np.rint(np.linalg.det(np.delete(faces, index, axis=2)))
        for index in range(n_cols)
    ]
    margins = signed_rows @ np.array(normals)
    return bool(((margins > 0).any(axis=0) == (margins < 0).any(axis=0)).all())
