"""End-to-end analyses of rework drivers, and queries that apply the fitted models."""

import json
from collections.abc import Mapping
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, lit, size

from caseflow.config import RunConfig
from caseflow.features.encoding import DesignMatrix, encode_cases
from caseflow.features.kinds import CATEGORY, MISSING_LABEL, infer_kinds
from caseflow.features.matrix import FeatureMatrix
from caseflow.functions.times import month_of, timestamp_ntz_literal
from caseflow.log import LogSpec, ProcessLog, bind_log
from caseflow.models.collinearity import compute_vif
from caseflow.models.diagnostics import compute_diagnostics, compute_residuals
from caseflow.models.elimination import report_feature_status
from caseflow.models.group_effects import estimate_group_effects
from caseflow.models.grouped import fit_rolling_months
from caseflow.models.scoring import ScoringModel, evaluate_scores
from caseflow.operators.cohorts import CohortQueries, Target, select_cases
from caseflow.operators.deliveries import (
    filter_accepted,
    screen_case_deliveries,
    winning_deliveries,
)
from caseflow.operators.enrich import compute_case_extents, summarize_cases
from caseflow.plans.analysis import (
    Analysis,
    AnalysisSpec,
    analyse_cases,
    regress_span_on_activities,
    publish_results,
    read_reduced_table,
    run_analysis,
)
from caseflow.plans.requests import run_requests
from caseflow.queries.invoices import (
    ANY_REWORK,
    CONFIG,
    IN_PERIOD_CONSTRAINTS,
    NON_FEATURE_COLUMNS,
    QUESTION,
    REMINDER,
    REPETITIVE_CONSTRAINTS,
    REVIEW,
    REWORK,
    LOG_SPEC,
    WATCHED_ACTIVITIES,
    invoice_log,
    new_store,
)
from caseflow.queries.records import restore_source_files
from caseflow.runtime import materialize, once, new_scratch_path
from caseflow.sources.configured import open_source
from caseflow.sources.line_files import read_lines_without_headers
from caseflow.sources.mock import build_mock_log, generate_mock_records
from caseflow.sources.tables import read_table

# Models the rework count from all features of a completed case.
REWORK_AMOUNT = AnalysisSpec(targets={"rework": REWORK}, exclude=NON_FEATURE_COLUMNS)

# Like REWORK_AMOUNT, but also one-hot encodes the business partner.
REWORK_BY_PARTNER = AnalysisSpec(targets={"rework": REWORK}, exclude=("note",))

# Models whether any rework occurs, using only the attributes available at invoice intake.
INTAKE_RISK = AnalysisSpec(
    targets={"rework": ANY_REWORK},
    attributes=(
        "channel",
        "current_total",
        "item_count",
        "purchasing_group",
        "some_ord1",
        "tax_total",
    ),
)

# Cohort: reviewed cases. Target: hours spent waiting after a question or a reminder.
ANSWER_WAIT_STATEMENTS = CohortQueries(
    cases="""
        SELECT case_key, created_at, channel, cost_code, current_total, item_count, purchasing_group, some_ord1
        FROM p WHERE created_at >= TIMESTAMP_NTZ '2010-01-01'""",
    keys=f"SELECT case_key FROM t WHERE activity = '{REVIEW}'",
    target=f"""
        SELECT case_key, coalesce(waited, 0) / 3600 AS waiting_hours
        FROM p_constrained LEFT JOIN (
            SELECT case_key, sum(dur_out) AS waited FROM t WHERE activity IN ('{QUESTION}', '{REMINDER}') GROUP BY ALL
        ) USING (case_key)""",
)

AVAILABLE_EVENT_TABLES = (CONFIG.source_events, "event_feed")


def driver_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the case features significantly associated with the rework count, starting from a JSON configuration."""
    return _run_configured_analysis(spark, data_dir, {"exclude": NON_FEATURE_COLUMNS})


def driver_analysis_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the driver analysis with a feature per business partner, so the design matrix widens as the data grows."""
    return _run_configured_analysis(spark, data_dir, {"exclude": ["note"]})


def driver_analysis_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the driver analysis on the repetitive cases within the analysis period."""
    constraints = {
        "cases": asdict(IN_PERIOD_CONSTRAINTS),
        "activities": asdict(REPETITIVE_CONSTRAINTS),
    }
    return _run_configured_analysis(
        spark, data_dir, {"exclude": NON_FEATURE_COLUMNS, **constraints}
    )


def driver_analysis_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drivers of answer wait time in reviewed cases, with the cohort and target defined in SQL."""
    return _run_configured_analysis(
        spark, data_dir, {"sql": asdict(ANSWER_WAIT_STATEMENTS)}
    )


def run_requested_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rework analysis for every accepted request and report the status of each."""

    @once
    def get_mock_records() -> DataFrame:
        return generate_mock_records(
            read_lines_without_headers(spark, restore_source_files(spark, data_dir))
        )

    def read_source(config: RunConfig) -> ProcessLog:
        if config.mockup:
            return build_mock_log(get_mock_records(), config.spec)
        if (
            config.source_cases != CONFIG.source_cases
            or config.source_events not in AVAILABLE_EVENT_TABLES
        ):
            raise LookupError(
                f"the source offers only {CONFIG.source_cases} with one of {AVAILABLE_EVENT_TABLES}"
            )
        return open_source(spark, config, data_dir)

    def resolve_config(requested: RunConfig) -> RunConfig:
        log_spec = LogSpec(requested.spec.case, requested.spec.time, LOG_SPEC.activity)
        store_options = {
            name: getattr(requested, name)
            for name in ("folder", "case_table", "event_table", "mockup")
        }
        analysis_config = {"exclude": NON_FEATURE_COLUMNS}
        return RunConfig(
            requested.source_cases,
            requested.source_events,
            log_spec,
            analysis=analysis_config,
            **store_options,
        )

    requests = read_table(spark, data_dir, "run_configs")
    return run_requests(
        requests, new_scratch_path(spark, "store"), read_source, resolve_config
    )


def driver_analysis_mock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the driver analysis in mock mode, on a snapshot of a seeded mock log generated from CSV files."""
    return _run_configured_analysis(
        spark, restore_source_files(spark, data_dir), {}, MOCKUP=True
    )


def driver_analysis_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intake attributes associated with whether a case has any rework."""
    return _publish_final_coefficients(
        spark, _analyse_intake(invoice_log(spark, data_dir), INTAKE_RISK)
    ).drop("label")


def driver_analysis_per_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the driver analysis with each watched activity as the target, sharing one design matrix."""
    spec = AnalysisSpec(
        {activity: Target((activity,)) for activity in WATCHED_ACTIVITIES},
        exclude=NON_FEATURE_COLUMNS,
    )
    coefficients = _publish_final_coefficients(
        spark, _analyse_enriched(invoice_log(spark, data_dir), spec)
    )
    return coefficients.select(
        col("label").alias("activity"),
        "term",
        "model",
        "coefficient",
        "std_error",
        "p_value",
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the final rework model: goodness of fit, overall significance test and residual diagnostics."""
    return _diagnose_rework_model(invoice_log(spark, data_dir), REWORK_AMOUNT)


def wide_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rework model whose candidate features also include every business partner."""
    return _diagnose_rework_model(invoice_log(spark, data_dir), REWORK_BY_PARTNER)


def design_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each unpruned feature in the design matrix that includes partners."""
    analysis = _analyse_enriched(invoice_log(spark, data_dir), REWORK_BY_PARTNER)
    unpruned_features = [
        name
        for name in analysis.matrix.names
        if name not in analysis.results["rework"].pruned
    ]
    return compute_vif(analysis.matrix, analysis.summary, unpruned_features)


def rework_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's residual under the final rework model, to identify outliers."""
    analysis = _analyse_enriched(invoice_log(spark, data_dir), REWORK_AMOUNT)
    target = REWORK_AMOUNT.target_columns["rework"]
    fit = analysis.results["rework"].fit
    return compute_residuals(analysis.matrix, "case_key", target, fit)


def design_feature_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the rework analysis pruned, eliminated or kept each feature in the design matrix."""
    analysis = _analyse_enriched(invoice_log(spark, data_dir), REWORK_AMOUNT)
    return report_feature_status(analysis.matrix, analysis.results["rework"])


def reduced_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-zero entries of the features selected by the rework analysis, for further modelling."""
    analysis = _analyse_enriched(invoice_log(spark, data_dir), REWORK_AMOUNT)
    reduced_matrix = analysis.matrix.restrict(analysis.results["rework"].fit.features)
    return (
        DesignMatrix.of(reduced_matrix)
        .cells()
        .select("case_key", "feature", "position", "value")
    )


def reduced_design_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features selected by the rework analysis as a wide table, with one named column per feature."""
    analysis = _analyse_enriched(invoice_log(spark, data_dir), REWORK_AMOUNT)
    store = new_store(spark)
    publish_results(analysis.results, store, analysis.matrix)
    return read_reduced_table(store, "rework")


def partner_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partner's effect on rework in a single regression, controlling for case mix."""
    attributes = ["channel", "current_total", "purchasing_group", "some_ord1"]
    cases = summarize_cases(
        invoice_log(spark, data_dir), REWORK.measure(LOG_SPEC).alias("target")
    )
    cohort = select_cases(
        cases, IN_PERIOD_CONSTRAINTS, ["case_key", "partner", "target", *attributes]
    )
    cohort = cohort.fillna({"partner": MISSING_LABEL})
    _, matrix = encode_cases(
        cohort, "case_key", infer_kinds(cohort, attributes), ["partner", "target"]
    )
    return estimate_group_effects(matrix, "target", "partner")


def order_return_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat orders and their shipments as a process log, and find the features associated with returns."""
    log_spec = LogSpec(case="o_orderkey", time="l_shipdate", activity="l_returnflag")
    orders, shipments = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    spec = AnalysisSpec(
        targets={"returned": Target(("R",), binary=True)},
        attributes=("step_count", "o_orderpriority", "o_orderstatus", "o_totalprice"),
        kinds={"o_orderpriority": CATEGORY, "o_orderstatus": CATEGORY},
    )
    analysis = _analyse_intake(
        bind_log(orders, shipments, log_spec, event_key="l_orderkey"), spec
    )
    return _publish_final_coefficients(spark, analysis).drop("label")


def activity_drivers_of_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elapsed seconds associated with each occurrence of an activity, and store the pruned activities."""
    log = invoice_log(spark, data_dir)
    cohort = select_cases(
        summarize_cases(log),
        IN_PERIOD_CONSTRAINTS,
        ["case_key", "created_at", "last_at"],
    )
    coefficients, pruned = regress_span_on_activities(
        cohort, log.timed_events(), LOG_SPEC
    )
    with new_store(spark).update() as update:
        update.replace("pruned", pruned)
    return coefficients.select(
        "term", "n_nonzero", "coefficient", "std_error", "p_value"
    )


def score_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the intake model, then score the new cases in the feed and store the predictions."""
    log = invoice_log(spark, data_dir)
    store = new_store(spark)
    _analyse_intake(log, INTAKE_RISK).scoring_model("rework").save(store)

    accepted = filter_accepted(
        screen_case_deliveries(read_table(spark, data_dir, "case_feed"), "case_key")
    )
    new_cases = winning_deliveries(accepted, "case_key").join(
        log.case_lookup(), "case_key", "left_anti"
    )
    n_unseen = size(array_intersect("unseen", lit(["channel", "purchasing_group"])))
    scored = ScoringModel.load(store).score(new_cases).withColumn("n_unseen", n_unseen)
    with store.update() as update:
        return update.replace(
            "scores", scored.select("case_key", "model", "prediction", "n_unseen")
        )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the intake model on cases created before October 2022, and evaluate it on each subsequent month."""
    cases = materialize(_build_intake_cases(invoice_log(spark, data_dir), INTAKE_RISK))
    is_train = col("created_at") < timestamp_ntz_literal(date(2022, 10, 1))
    model = analyse_cases(
        cases.filter(is_train), "case_key", INTAKE_RISK
    ).scoring_model("rework")
    scored = model.score(cases.filter(~is_train)).withColumn(
        "start_month", month_of(col("created_at"))
    )
    return evaluate_scores(scored, INTAKE_RISK.target_columns["rework"], "start_month")


def driver_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a rework regression over a rolling six-month window to track coefficient drift."""
    attributes = ["some_ord1", "purchasing_group", "channel"]
    cases = compute_case_extents(
        invoice_log(spark, data_dir),
        REWORK.measure(LOG_SPEC).alias("target"),
        attributes=attributes,
    )
    flagged = cases.withColumns(
        {"is_k03": col("purchasing_group") == "K03", "is_edi": col("channel") == "edi"}
    )
    matrix = FeatureMatrix.from_columns(
        flagged, ["some_ord1", "is_k03", "is_edi"], keep=["created_at", "target"]
    )
    fits = fit_rolling_months(matrix, "target", "created_at", months=6, min_rows=20)
    return fits.select(
        "end_month", "term", "n_cases", "coefficient", "std_error", "p_value"
    )


def _run_configured_analysis(
    spark: SparkSession, source_dir: str, analysis_config: Mapping, **flags: bool
) -> DataFrame:
    source_config = {
        "p_Table": CONFIG.source_cases,
        "p_index_col": LOG_SPEC.case,
        "t_Table": CONFIG.source_events,
        "t_datetime_col": LOG_SPEC.time,
        "t_activity_col": LOG_SPEC.activity,
        "t_tiebreak_col": "event_id",
    }
    config_json = json.dumps(
        {**flags, "raw_data_config": source_config, "analysis": analysis_config},
        default=str,
    )
    report = run_analysis(
        spark, config_json, new_scratch_path(spark, "store"), date.today(), source_dir
    )
    return report.coefficients.drop("label")


def _analyse_enriched(log: ProcessLog, spec: AnalysisSpec) -> Analysis:
    """Analyse the enriched cases without storing a snapshot, in one pass over the events."""
    return analyse_cases(
        summarize_cases(log, *spec.target_measures(log.spec)), log.spec.case, spec
    )


def _build_intake_cases(log: ProcessLog, spec: AnalysisSpec) -> DataFrame:
    """Return cases with their targets and the attributes that don't need step durations, which avoids sequencing events."""
    attributes = [name for name in spec.attributes if name in log.cases.columns]
    return compute_case_extents(
        log, *spec.target_measures(log.spec), attributes=attributes
    )


def _analyse_intake(log: ProcessLog, spec: AnalysisSpec) -> Analysis:
    return analyse_cases(_build_intake_cases(log, spec), log.spec.case, spec)


def _diagnose_rework_model(log: ProcessLog, spec: AnalysisSpec) -> DataFrame:
    analysis = _analyse_enriched(log, spec)
    target = spec.target_columns["rework"]
    return compute_diagnostics(
        analysis.matrix,
        analysis.summary,
        "case_key",
        target,
        analysis.results["rework"].fit,
    )


def _publish_final_coefficients(spark: SparkSession, analysis: Analysis) -> DataFrame:
    return publish_results(
        analysis.results, new_store(spark), analysis.matrix, with_matrix=False
    ).coefficients
