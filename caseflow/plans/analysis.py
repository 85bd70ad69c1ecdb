"""Driver analysis: find the case features in a log that are significantly associated with an outcome.

The models describe association, not causation. The default features include step counts and durations, which
leak the target's own events; for forecasting, restrict ``attributes`` to those known at intake.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caseflow.config import ConfigError, RunConfig, hash_settings
from caseflow.features.encoding import build_activity_count_matrix, encode_cases
from caseflow.features.kinds import (
    KINDS,
    MONTH,
    DateFormats,
    infer_kinds,
    parse_date_columns,
    get_text_columns,
)
from caseflow.features.matrix import FeatureMatrix
from caseflow.features.vocabulary import Catalogue
from caseflow.functions.columns import column
from caseflow.log import EnrichedLog, LogSpec
from caseflow.models.elimination import (
    DEFAULT_THRESHOLDS,
    EliminationResult,
    EliminationReport,
    EliminationThresholds,
    run_backward_elimination,
    build_elimination_report,
)
from caseflow.models.fits import COEFFICIENT_SCHEMA, INTERCEPT, Fit, defined
from caseflow.models.regression import Regression, prepare_regressions
from caseflow.models.scoring import ScoringModel
from caseflow.models.summary import MatrixSummary
from caseflow.models.wide.design import WideSummary, is_wide
from caseflow.operators.cohorts import (
    ActivityConstraints,
    CaseConstraints,
    CohortQueries,
    Target,
    filter_cases,
    enrich_cases_with_measures,
    select_by_activity,
    select_cases,
)
from caseflow.operators.date_forms import detect_date_formats
from caseflow.operators.enrich import elapsed_span
from caseflow.operators.quality import require_aligned
from caseflow.plans.snapshots import Snapshot, load_or_build
from caseflow.runtime import local_table, materialize, run_concurrently
from caseflow.sources.configured import open_source
from caseflow.sources.store import TableStore

RESULTS_FOLDER = "analysis-results"

# Used when the configuration defines no targets: the count of the two activity codes that indicate rework.
DEFAULT_TARGETS = {"rework": {"activities": ["act_qqrr_", "act_rrss_"]}}

_TARGET_PREFIX = "_target_"

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisSpec:
    """The targets, features and cohort filters of an analysis.

    Attributes:
        targets: The outcomes, keyed by label. Backward elimination runs separately for each, on the same features.
        attributes: The case columns to encode, in order. Defaults to all columns.
        exclude: Columns to exclude, such as free text and identifiers.
        kinds: Per-column overrides for the inferred feature kinds.
        cases: Case-level constraints.
        activities: Activity-level constraints.
        thresholds: Thresholds for dropping features.
        sql: SQL queries that select cases before any constraints are applied, and may replace ``targets``.
        date_forms: Spark datetime patterns for text attributes, in addition to the standard formats and the log's.
        discover_dates: Whether to also auto-detect the date formats of each text attribute.
    """

    targets: Mapping[str, Target] = field(default_factory=dict)
    attributes: Sequence[str] | None = None
    exclude: Sequence[str] = ()
    kinds: Mapping[str, str] = field(default_factory=dict)
    cases: CaseConstraints | None = None
    activities: ActivityConstraints | None = None
    thresholds: EliminationThresholds = DEFAULT_THRESHOLDS
    sql: CohortQueries | None = None
    date_forms: Sequence[str] = ()
    discover_dates: bool = False

    def __post_init__(self) -> None:
        if bool(self.targets) == bool(self.sql and self.sql.target):
            raise ValueError(
                "an analysis needs either some targets or a statement for them"
            )
        if unknown_kinds := set(self.kinds.values()) - set(KINDS):
            raise ValueError(f"a kind is one of {KINDS}, not {unknown_kinds}")
        filter_activities = [self.activities.activities] if self.activities else []
        target_activities = [target.activities for target in self.targets.values()]
        list_settings = [
            self.attributes,
            self.exclude,
            self.date_forms,
            *filter_activities,
            *target_activities,
        ]
        if any(isinstance(value, str) for value in list_settings):
            raise TypeError(
                "give columns, forms and activities as a list, even a single one"
            )

    @classmethod
    def from_settings(cls, settings: Mapping) -> Self:
        """Parse the ``analysis`` section of a configuration, whose keys match the attributes of this class."""
        parsers = {
            "targets": lambda section: {
                label: Target(**target) for label, target in section.items()
            },
            "cases": _parse_case_constraints,
            "activities": lambda section: ActivityConstraints(**section),
            "thresholds": lambda section: EliminationThresholds(**section),
            "sql": lambda section: CohortQueries(**section),
        }
        try:
            settings = {
                "targets": (
                    {} if "target" in settings.get("sql", ()) else DEFAULT_TARGETS
                ),
                **settings,
            }
            return cls(
                **{
                    key: parsers[key](value) if key in parsers else value
                    for key, value in settings.items()
                }
            )
        except (AttributeError, TypeError, ValueError) as error:
            raise ConfigError(
                "incomplete", f"in the analysis section: {error}"
            ) from error

    @property
    def target_columns(self) -> dict[str, str]:
        """The column name for each target label. Labels are free text, so the columns are numbered instead."""
        return _assign_target_columns(self.targets)

    def target_measures(self, log_spec: LogSpec) -> list[Column]:
        """Return the aggregate expressions that compute the target columns from a case's events."""
        return [
            self.targets[label].measure(log_spec).alias(name)
            for label, name in self.target_columns.items()
        ]

    def attributes_of(self, cases: DataFrame, key: str) -> list[str]:
        """Return the columns of ``cases`` to encode as features."""
        candidate_cols = cases.columns if self.attributes is None else self.attributes
        return [
            name
            for name in candidate_cols
            if name not in (key, *self.exclude, *self.target_columns.values())
        ]


@dataclass(frozen=True)
class Analysis:
    """The output of an analysis: feature kinds and labels, the feature matrix and summary, and per-target results."""

    catalogue: Catalogue
    date_forms: DateFormats
    matrix: FeatureMatrix
    summary: MatrixSummary | WideSummary
    results: dict[str, EliminationResult]

    def scoring_model(self, label: str) -> ScoringModel:
        """Return a target's final model, which can be saved or used to score other cases."""
        model = ScoringModel.of_fit(
            self.results[label].fit, self.matrix.names, self.catalogue
        )
        return replace(model, date_forms=self.date_forms)


def analyse(log: EnrichedLog, spec: AnalysisSpec) -> Analysis:
    """Select a cohort from an enriched log and analyse it. Raises if a constraint filters out every case."""
    key = log.spec.case
    cases = spec.sql.select(log) if spec.sql else log.cases
    attributes = spec.attributes_of(cases, key)
    spec = replace(spec, date_forms=(*spec.date_forms, *log.spec.time_forms))
    # User-supplied SQL may be expensive or non-deterministic, so its result must be materialized.
    if log.parts and not (
        spec.sql or spec.activities or (spec.cases and spec.cases.where)
    ):
        return _analyse_bucketed_log(log, attributes, spec)
    if spec.targets:
        target_cols = spec.target_columns
        measured_df = enrich_cases_with_measures(log, *spec.target_measures(log.spec))
        if spec.sql:
            measured_df = cases.join(
                measured_df.select(column(key), *target_cols.values()), key, "left"
            )
        cohort = select_cases(
            measured_df, spec.cases, [key, *attributes, *target_cols.values()]
        )
    else:
        cohort = select_cases(cases, spec.cases, cases.columns)
    if spec.activities:
        cohort = select_by_activity(cohort, log, spec.activities)
    if not spec.targets:
        sql_targets_df = spec.sql.measure(log, cohort)
        target_cols = _assign_target_columns(
            name for name in sql_targets_df.columns if name != key
        )
        targets_df = materialize(sql_targets_df.withColumnsRenamed(target_cols))
        require_aligned(cohort, targets_df, key)
        cohort = materialize(cohort.join(targets_df, key))
    return _analyse_cohort(cohort, key, attributes, target_cols, spec)


def analyse_cases(cases: DataFrame, key: str, spec: AnalysisSpec) -> Analysis:
    """Analyse cases that already have the ``spec.target_measures`` columns, avoiding a scan of the events."""
    if spec.activities or spec.sql:
        raise ValueError(
            "activity constraints and statements need the events; use analyse"
        )
    attributes = spec.attributes_of(cases, key)
    target_cols = spec.target_columns
    cohort = select_cases(cases, spec.cases, [key, *attributes, *target_cols.values()])
    return _analyse_cohort(cohort, key, attributes, target_cols, spec)


def publish_results(
    results: Mapping[str, EliminationResult],
    store: TableStore,
    matrix: FeatureMatrix,
    with_matrix: bool = True,
) -> EliminationReport:
    """Log elimination results and write the ``coefficients``, ``models``, ``pruned`` and ``trace`` tables.

    If ``with_matrix`` is set, also write ``matrix`` and ``features``, restricted to each label's selected features.
    """
    report = build_elimination_report(store.spark, results).named(matrix)
    tables = {name: table.coalesce(1) for name, table in vars(report).items()}
    if with_matrix:
        reduced = {
            label: matrix.restrict(result.fit.features)
            for label, result in results.items()
        }
        tables["matrix"] = _union_with_labels(
            {label: submatrix.rows for label, submatrix in reduced.items()}
        )
        tables["features"] = _union_with_labels(
            {label: submatrix.name_table() for label, submatrix in reduced.items()}
        ).coalesce(1)
    with store.update() as update:
        update.clear()
        run_concurrently(
            store.spark,
            *(partial(update.replace, name, table) for name, table in tables.items()),
        )
    for label, result in results.items():
        _logger.info(
            "%s: %d of %d features survive",
            label,
            len(result.fit.features),
            len(matrix.names),
        )
        if matrix.glossary is None:
            _logger.info("%s: pruned %s", label, result.pruned)
            for candidate in result.candidates:
                _logger.info("%s: %s", label, candidate)
    return report


def read_reduced_table(store: TableStore, label: str) -> DataFrame:
    """Read a label's published matrix in wide format: the case key and one named column per selected feature."""
    version = store.current()
    matrix_df, features_df = (
        version.read(name).filter(col("label") == label)
        for name in ("matrix", "features")
    )
    feature_names = tuple(
        row.feature for row in features_df.orderBy("position").collect()
    )
    target_cols = (
        name for name in matrix_df.columns if name.startswith(_TARGET_PREFIX)
    )
    return FeatureMatrix(
        matrix_df.drop("label", *target_cols), feature_names
    ).to_columns()


def results_store(snapshot: Snapshot) -> TableStore:
    """Return the results store for a snapshot's configured analysis. Each analysis config has its own directory."""
    results_dir = f"{snapshot.store.root}/{RESULTS_FOLDER}/{hash_settings(snapshot.config.analysis)}"
    return TableStore(snapshot.store.spark, results_dir, compact=True)


def run_analysis(
    spark: SparkSession,
    config: RunConfig | str,
    store_dir: str,
    day: date,
    data_dir: str | None = None,
) -> EliminationReport:
    """Run the full job from a config or its JSON string: load or build the snapshot, analyse it and publish results."""
    config = RunConfig.parse(config) if isinstance(config, str) else config
    spec = AnalysisSpec.from_settings(config.analysis)
    load_result = load_or_build(
        spark, config, store_dir, day, lambda: open_source(spark, config, data_dir)
    )
    analysis = analyse(load_result.log, spec)
    store = results_store(load_result.snapshot)
    _logger.info("storing the results in %s", store.root)
    return publish_results(analysis.results, store, analysis.matrix)


def regress_span_on_activities(
    cohort: DataFrame,
    events: DataFrame,
    log_spec: LogSpec,
    thresholds: EliminationThresholds = DEFAULT_THRESHOLDS,
) -> tuple[DataFrame, DataFrame]:
    """Regress the cases' elapsed time on their activity counts, in seconds per occurrence.

    Returns the coefficients, with the number of cases that have each activity, and the pruned features.
    """
    spans_df = cohort.select(
        column(log_spec.case), elapsed_span(log_spec).alias("span")
    )
    matrix = build_activity_count_matrix(spans_df, events, log_spec)
    spark = cohort.sparkSession
    pruned, fit, nonzero_counts = _fit_pruned(matrix, "span", thresholds)
    term_rows = [
        (*term, count)
        for term, count in zip(fit.coefficient_rows(), nonzero_counts, strict=True)
    ]
    return (
        matrix.named(
            local_table(spark, term_rows, f"{COEFFICIENT_SCHEMA}, n_nonzero bigint"),
            "term",
        ),
        matrix.named(
            local_table(spark, pruned.items(), "feature string, reason string"),
            "feature",
        ),
    )


def estimate_effects(
    matrix: FeatureMatrix,
    target: str,
    thresholds: EliminationThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Prune a matrix, fit OLS on the remaining features, and return each term's non-zero row count and coefficient.

    Standard errors are omitted because they need one solve per label when high-cardinality attributes are crossed.
    """
    _, fit, nonzero_counts = _fit_pruned(
        matrix.with_rows(materialize(matrix.rows)), target, thresholds
    )
    term_rows = zip(
        (INTERCEPT, *fit.features),
        nonzero_counts,
        map(defined, fit.coefficients),
        strict=True,
    )
    terms_df = local_table(
        matrix.rows.sparkSession,
        term_rows,
        "term string, n_nonzero bigint, coefficient double",
    )
    return matrix.named(terms_df, "term")


def _fit_pruned(
    matrix: FeatureMatrix, target: str, thresholds: EliminationThresholds
) -> tuple[dict[str, str], Fit, list[int]]:
    regression = prepare_regressions(matrix, [target])[target]
    pruned = regression.prune(thresholds.correlation, thresholds.rank_tolerance)
    retained_indices = {
        name: index
        for index, name in enumerate(matrix.names, start=1)
        if name not in pruned
    }
    return (
        pruned,
        regression.ols(list(retained_indices)),
        regression.summary.n_nonzero[[0, *retained_indices.values()]].tolist(),
    )


def _assign_target_columns(labels: Iterable[str]) -> dict[str, str]:
    return {
        label: f"{_TARGET_PREFIX}{index}" for index, label in enumerate(labels, start=1)
    }


def _union_with_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            table.select(lit(label).alias("label"), "*")
            for label, table in tables.items()
        ),
    )


def _analyse_bucketed_log(
    log: EnrichedLog, attributes: Sequence[str], spec: AnalysisSpec
) -> Analysis:
    """Analyse a cohort directly from the log's buckets, so computing and validating targets needs no shuffle."""
    key = log.spec.case
    target_cols = spec.target_columns
    measures = spec.target_measures(log.spec)
    selected_cols = [key, *attributes, *target_cols.values()]
    cohort = select_cases(
        enrich_cases_with_measures(log, *measures),
        spec.cases,
        selected_cols,
        in_place=True,
    )
    parts = [
        filter_cases(
            enrich_cases_with_measures(part, *measures), spec.cases, selected_cols
        )
        for part in log.parts
    ]
    return _analyse_cohort(cohort, key, attributes, target_cols, spec, parts)


def _analyse_cohort(
    cohort: DataFrame,
    key: str,
    attributes: Sequence[str],
    target_cols: Mapping[str, str],
    spec: AnalysisSpec,
    parts: Sequence[DataFrame] = (),
) -> Analysis:
    """Encode the cohort and run backward elimination for each target on a shared matrix and summary.

    Kinds and labels are inferred from the cohort only. It is either materialized, or read in place and also
    passed as ``parts`` with disjoint case keys.
    """
    target_names = list(target_cols.values())
    *_, (kinds, date_formats) = run_concurrently(
        cohort.sparkSession,
        *(
            partial(require_aligned, part, part.dropna(subset=target_names), key)
            for part in parts or [cohort]
        ),
        lambda: _infer_attribute_kinds(cohort, attributes, spec),
    )
    catalogue, encoded = encode_cases(
        parse_date_columns(cohort, date_formats), key, kinds, [key, *target_names]
    )
    matrix, regressions = _prepare_fits(encoded, target_names, in_place=bool(parts))
    results = {
        label: run_backward_elimination(regressions[name], spec.thresholds)
        for label, name in target_cols.items()
    }
    return Analysis(
        catalogue, date_formats, matrix, regressions[target_names[0]].summary, results
    )


def _prepare_fits(
    matrix: FeatureMatrix, targets: Sequence[str], in_place: bool
) -> tuple[FeatureMatrix, dict[str, Regression]]:
    """Prepare regressions, materializing the matrix unless it is ``in_place``, narrow and scanned only once by OLS."""
    if in_place and not is_wide(matrix):
        regressions = prepare_regressions(matrix, targets)
        if not any(regression.is_binary for regression in regressions.values()):
            return matrix, regressions
    materialized = matrix.with_rows(materialize(matrix.rows))
    return materialized, prepare_regressions(materialized, targets)


def _infer_attribute_kinds(
    cohort: DataFrame, attributes: Sequence[str], spec: AnalysisSpec
) -> tuple[dict[str, str], DateFormats]:
    """Return the kind of each attribute, and the additional date formats for text columns that contain dates."""
    text_cols = get_text_columns(cohort, attributes)
    detected_formats = (
        detect_date_formats(cohort, text_cols).patterns if spec.discover_dates else {}
    )
    date_formats = {
        name: (*spec.date_forms, *detected_formats.get(name, ())) for name in text_cols
    }
    kinds = infer_kinds(cohort, attributes, spec.kinds, date_formats)
    return kinds, {
        name: formats
        for name, formats in date_formats.items()
        if formats and kinds[name] == MONTH
    }


def _parse_case_constraints(section: Mapping) -> CaseConstraints:
    datetime_keys = [
        key for key in ("created_from", "finished_before") if section.get(key)
    ]
    return CaseConstraints(
        **{
            **section,
            **{key: datetime.fromisoformat(section[key]) for key in datetime_keys},
        }
    )
