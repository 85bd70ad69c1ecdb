"""Check the model queries against brute-force NumPy computations over the full tables."""

import json
from datetime import datetime
from functools import cache

import numpy as np
import pandas as pd

from caseflow.models.fits import defined
from caseflow.models.pruning import reduce_to_full_rank
from caseflow.models.regression import Regression
from caseflow.models.summary import MatrixSummary
from caseflow.queries import analyses, cohorts, features, feeds, measures, wide
from caseflow.queries.invoices import MEASURES, WATCHED_ACTIVITIES
from caseflow.queries.shared_sql import WITH_LOG_SQL
from caseflow.runtime import local_table
from tests import brute_force
from tests.support import assert_rows_equal, get_data_dir, run_duckdb

TOLERANCE = 1e-6
INFERENCE_COLUMNS = (
    "coefficient",
    "std_error",
    "statistic",
    "p_value",
    "ci_low",
    "ci_high",
)
BRIEF_INFERENCE_COLUMNS = ("coefficient", "std_error", "p_value")
INTAKE_ATTRIBUTES = list(analyses.INTAKE_RISK.attributes)
INTAKE_CATEGORICAL_COLUMNS = {"channel", "purchasing_group"}


def query_to_pandas(data_dir, sql, index="case_key"):
    return run_duckdb(data_dir, sql).to_pandas().set_index(index).sort_index()


def case_measures(data_dir):
    return query_to_pandas(data_dir, "SELECT DISTINCT * FROM case_measures")


def split_features_and_label(df, feature_cols, label_col):
    labeled_df = df[df[label_col].notna()]
    return labeled_df[list(feature_cols)].fillna(0), labeled_df[label_col]


def load_enriched_cases(data_dir):
    return query_to_pandas(data_dir, f"{WITH_LOG_SQL} SELECT * FROM enriched")


@cache
def design(data_dir, cohort_sql="SELECT case_key FROM process_cases"):
    sql = features.DESIGN_CELLS_SQL.replace(
        "FROM enriched)", f"FROM enriched WHERE case_key IN ({cohort_sql}))"
    )
    cells = run_duckdb(data_dir, sql).to_pandas()
    pivoted_df = cells.pivot(
        index="case_key", columns=["position", "feature"], values="value"
    )
    return pivoted_df.sort_index(axis=1).droplevel("position", axis=1).fillna(0)


def build_design_with_partners(data_dir):
    base_matrix = design(data_dir)
    cases = load_enriched_cases(data_dir)
    insert_at = next(
        index
        for index, name in enumerate(base_matrix)
        if name.startswith("purchasing_group")
    )
    partner_dummies = brute_force.encode(cases, ["partner"], {"partner"}, cases)
    return pd.concat(
        [
            base_matrix.iloc[:, :insert_at],
            partner_dummies,
            base_matrix.iloc[:, insert_at:],
        ],
        axis=1,
    )


def make_dense_regression(matrix, target):
    """Build a regression using the dense methods, which are tested against brute force on narrower matrices."""
    summary = MatrixSummary.of_block(
        np.column_stack([np.ones(len(matrix)), matrix, target])
    )
    return Regression(list(matrix), summary, matrix.shape[1] + 1)


@cache
def rework_elimination(data_dir):
    return brute_force.eliminate(design(data_dir), load_enriched_cases(data_dir).target)


def fit_intake_model(train_df):
    encoded = brute_force.encode(
        train_df, INTAKE_ATTRIBUTES, INTAKE_CATEGORICAL_COLUMNS, train_df
    )
    return brute_force.eliminate(encoded, train_df.target.clip(upper=1))[0]


def test_matrix_rank(spark, data_dir):
    singular_values = np.linalg.svd(
        case_measures(data_dir)[list(MEASURES)].fillna(0), compute_uv=False
    )
    rank = int((singular_values > 0.1).sum())
    expected = [
        (position, value * (value > 0.1), rank)
        for position, value in enumerate(singular_values, start=1)
    ]
    assert_rows_equal(measures.matrix_rank(spark, data_dir), expected, TOLERANCE)


def test_drop_dependent(spark, data_dir):
    rank_trace = brute_force.trace_rank_pruning(
        case_measures(data_dir)[list(MEASURES)].fillna(0)
    )
    assert_rows_equal(
        measures.drop_dependent(spark, data_dir),
        [(name, *flags) for name, flags in rank_trace.items()],
    )


def test_decorrelate_measures(spark, data_dir):
    measures_df = case_measures(data_dir)[list(MEASURES)]
    correlated_cols = brute_force.find_correlated_columns(measures_df)
    rank_trace = brute_force.trace_rank_pruning(
        measures_df.drop(columns=correlated_cols).fillna(0)
    )
    retained_cols = sorted(name for name, flags in rank_trace.items() if not flags[2])
    expected = [(name, "correlated", None) for name in correlated_cols]
    expected += [
        (name, "dependent", None) for name in rank_trace if name not in retained_cols
    ]
    expected += [
        (name, "kept", position) for position, name in enumerate(retained_cols, start=1)
    ]
    assert_rows_equal(measures.decorrelate_measures(spark, data_dir), expected)


def test_fit_ols(spark, data_dir):
    fit = brute_force.ols(
        *split_features_and_label(
            case_measures(data_dir), measures.PREDICTORS, "complaints"
        )
    )
    assert_rows_equal(
        measures.fit_ols(spark, data_dir), fit.rows(*INFERENCE_COLUMNS), TOLERANCE
    )


def test_fit_logit(spark, data_dir):
    fit = brute_force.logit(
        *split_features_and_label(
            case_measures(data_dir), measures.PREDICTORS, "escalated"
        )
    )
    assert_rows_equal(
        measures.fit_logit(spark, data_dir), fit.rows(*INFERENCE_COLUMNS), TOLERANCE
    )


def test_fit_auto(spark, data_dir):
    expected = []
    for label, reason in {
        "complaints": "not_binary",
        "escalated": "converged",
        "audited": "no_convergence",
    }.items():
        fit = brute_force.auto(
            *split_features_and_label(
                case_measures(data_dir), measures.PREDICTORS, label
            )
        )
        metrics = (
            fit.log_likelihood,
            2 * len(fit.terms) - 2 * fit.log_likelihood,
            fit.r_squared,
        )
        expected.append(
            (
                label,
                fit.model,
                reason,
                fit.n_rows,
                *metrics,
                fit.weakest(),
                fit.p_value(fit.weakest()),
            )
        )
    assert_rows_equal(measures.fit_auto(spark, data_dir), expected, TOLERANCE)


def test_backward_eliminate(spark, data_dir):
    expected = [
        (label, *step)
        for label in ("complaints", "escalated")
        for step in brute_force.eliminate(
            *split_features_and_label(case_measures(data_dir), MEASURES, label)
        )[1]
    ]
    assert_rows_equal(measures.backward_eliminate(spark, data_dir), expected, TOLERANCE)


def test_drivers_per_group(spark, data_dir):
    cases = case_measures(data_dir).join(
        query_to_pandas(data_dir, "SELECT DISTINCT * FROM process_cases"), how="inner"
    )
    expected = []
    for group, group_df in cases[cases.complaints.notna()].groupby(
        "purchasing_group", dropna=False
    ):
        if len(group_df) >= 20:
            fit, _ = brute_force.eliminate(
                *split_features_and_label(group_df, MEASURES[:12], "complaints")
            )
            group_key = None if pd.isna(group) else group
            expected += [
                (group_key, *row)
                for row in fit.rows("model", "n_cases", *BRIEF_INFERENCE_COLUMNS)
            ]
    assert_rows_equal(measures.drivers_per_group(spark, data_dir), expected, TOLERANCE)


def test_single_feature_screen(spark, data_dir):
    matrix = design(data_dir)
    target = load_enriched_cases(data_dir).target
    expected = []
    for name in matrix.columns[matrix.nunique() > 1]:
        fit = brute_force.ols(matrix[[name]], target)
        intercept, slope = fit.terms.coefficient
        expected.append(
            (
                name,
                (matrix[name] != 0).sum(),
                slope,
                intercept,
                fit.r_squared,
                fit.p_value(name),
            )
        )
    assert_rows_equal(
        features.single_feature_screen(spark, data_dir), expected, TOLERANCE
    )


def test_driver_analysis(spark, data_dir):
    fit, _ = rework_elimination(data_dir)
    assert_rows_equal(
        analyses.driver_analysis(spark, data_dir),
        fit.rows("model", "n_cases", *INFERENCE_COLUMNS),
        TOLERANCE,
    )


def test_rework_residuals(spark, data_dir):
    fitted = brute_force.predict(rework_elimination(data_dir)[0], design(data_dir))
    expected = [
        (key, y, fitted[key], y - fitted[key])
        for key, y in load_enriched_cases(data_dir).target.items()
    ]
    assert_rows_equal(analyses.rework_residuals(spark, data_dir), expected, TOLERANCE)


def test_model_summary(spark, data_dir):
    (fit, _), matrix, target = (
        rework_elimination(data_dir),
        design(data_dir),
        load_enriched_cases(data_dir).target,
    )
    residuals = (target - brute_force.predict(fit, matrix)).sort_index().to_numpy()
    n, k = len(residuals), len(fit.terms) - 1
    residual_variance = (residuals**2).sum() / fit.degrees
    skewness, kurtosis = (
        np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
    )
    expected = {
        "n_features": k,
        "bic": np.log(n) * (k + 1) - 2 * fit.log_likelihood,
        "adjusted_r_squared": 1 - residual_variance / target.var(),
        "overall_statistic": (target.var() * (n - 1) - (residuals**2).sum())
        / k
        / residual_variance,
        "condition_number": np.linalg.cond(matrix.assign(const=1.0)[fit.terms.index]),
        "skewness": skewness,
        "kurtosis": kurtosis,
        "jarque_bera": n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4),
        "durbin_watson": (np.diff(residuals) ** 2).sum() / (residuals**2).sum(),
    }
    summary_df = analyses.model_summary(spark, data_dir).select(*expected)
    assert_rows_equal(summary_df, [tuple(expected.values())], TOLERANCE)


def test_design_feature_selection_statuses(spark, data_dir):
    (fit, trace), matrix = rework_elimination(data_dir), design(data_dir)
    statuses = dict.fromkeys(matrix.columns, ("dependent", None, None))
    statuses |= dict.fromkeys(
        brute_force.find_correlated_columns(matrix), ("correlated", None, None)
    )
    statuses |= {
        term: ("eliminated", step, p_value) for step, _, _, term, p_value, _ in trace
    }
    statuses |= dict.fromkeys(fit.terms.index[1:], ("kept", None, None))
    expected = [
        (name, position, *statuses[name])
        for position, name in enumerate(matrix.columns, start=1)
    ]
    assert_rows_equal(
        analyses.design_feature_fates(spark, data_dir), expected, TOLERANCE
    )


def test_reduced_design_matrix(spark, data_dir):
    selected_cols = enumerate(rework_elimination(data_dir)[0].terms.index[1:], start=1)
    matrix = design(data_dir)
    expected = [
        (key, name, position, x)
        for position, name in selected_cols
        for key, x in matrix[name].items()
        if x
    ]
    assert_rows_equal(analyses.reduced_design_matrix(spark, data_dir), expected)


def test_reduced_design_table(spark, odd_dir):
    selected_cols = list(rework_elimination(odd_dir)[0].terms.index[1:])
    result_df = analyses.reduced_design_table(spark, odd_dir)
    assert result_df.columns == ["case_key", *selected_cols]
    assert_rows_equal(
        result_df, list(design(odd_dir)[selected_cols].itertuples(name=None))
    )


def test_driver_analysis_sql(spark, data_dir):
    cases = query_to_pandas(
        data_dir,
        f"""{WITH_LOG_SQL}
        SELECT * REPLACE (strftime(created_at, '%Y-%m') AS created_at),
               (SELECT coalesce(sum(dur_out), 0) / 3600 FROM steps s
                WHERE s.case_key = e.case_key AND activity IN ('act_qqrr_', 'act_qrrr_')) AS hours
        FROM enriched e
        WHERE created_at >= '2010-01-01' AND case_key IN (SELECT case_key FROM steps WHERE activity = 'act_ppqq_')""",
    )
    columns = [
        "created_at",
        "channel",
        "cost_code",
        "current_total",
        "item_count",
        "purchasing_group",
        "some_ord1",
    ]
    encoded = brute_force.encode(
        cases, columns, {"created_at", "cost_code", *INTAKE_CATEGORICAL_COLUMNS}, cases
    )
    expected = brute_force.eliminate(encoded, cases.hours)[0].rows(
        "model", "n_cases", *INFERENCE_COLUMNS
    )
    assert_rows_equal(
        analyses.driver_analysis_sql(spark, data_dir), expected, TOLERANCE
    )


def test_partner_effects(spark, data_dir):
    cases = load_enriched_cases(data_dir).loc[
        query_to_pandas(data_dir, cohorts.STRICT_COHORT_SQL).index
    ]
    covariates = ["channel", "current_total", "purchasing_group", "some_ord1"]
    dummies = pd.get_dummies(cases.partner.fillna("None"), dtype=float)
    matrix = np.column_stack(
        [
            dummies,
            brute_force.encode(cases, covariates, INTAKE_CATEGORICAL_COLUMNS, cases),
        ]
    )
    pseudoinverse = np.linalg.pinv(matrix)
    dof = len(matrix) - matrix.shape[1]
    sizes = dummies.sum()
    contrasts = (np.eye(len(sizes)) - sizes.to_numpy() / len(matrix)) @ pseudoinverse[
        : len(sizes)
    ]
    residual_std = np.linalg.norm(
        cases.target - matrix @ (pseudoinverse @ cases.target)
    ) / np.sqrt(dof)
    effects = contrasts @ cases.target
    std_errors = residual_std * np.linalg.norm(contrasts, axis=1)
    p_values = [
        max(brute_force.t_two_sided_p_value(statistic, dof), 1e-9)
        for statistic in effects / std_errors
    ]
    expected = zip(
        sizes.index,
        sizes.astype(int),
        cases.target @ dummies / sizes,
        effects,
        std_errors,
        p_values,
        strict=True,
    )
    assert_rows_equal(
        analyses.partner_effects(spark, data_dir), list(expected), TOLERANCE
    )


def test_run_requested_analyses(spark, odd_dir, tmp_path):
    def config(**changes):
        base_config = {
            "p_Table": "process_cases",
            "p_index_col": "case_key",
            "t_Table": "process_events",
        }
        return json.dumps(
            {
                "raw_data_config": base_config
                | {"t_datetime_col": "event_time"}
                | changes
            }
        )

    # Synthetic requests, some of them intentionally invalid.
    payloads = [
        config(DEBUG=1),
        config(),
        "{",
        config(t_Table="orders"),
        config(p_index_col="key"),
        config(MOCKUP=1),
    ]
    requests = [
        (run_id, datetime(2023, 4, 1, 9 - run_id), payload)
        for run_id, payload in enumerate(payloads)
    ]
    schema = "run_id bigint, requested_at timestamp_ntz, config string"
    local_table(spark, requests, schema).write.parquet(
        f"{tmp_path}/run_configs.parquet"
    )
    for name in ("process_cases", "process_events", "source_lines"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")

    (fit, _), cases = rework_elimination(odd_dir), load_enriched_cases(odd_dir)
    metrics = len(cases), cases.step_count.sum(), len(fit.terms) - 1, fit.r_squared
    outcomes = [
        ("ok", True, *metrics),
        ("ok", False, *metrics),
        ("bad_json",),
        ("failed",),
        ("failed",),
        ("ok", False),
    ]
    expected = [
        (run_id, *outcome, *[None] * (6 - len(outcome)))
        for run_id, outcome in enumerate(outcomes)
    ]
    assert_rows_equal(
        analyses.run_requested_analyses(spark, str(tmp_path)), expected, TOLERANCE
    )


def test_corrupt_source_fails_only_its_run_and_any_table_name_is_accepted(
    spark, odd_dir, tmp_path
):
    base_config = {
        "p_Table": "process_cases",
        "p_index_col": "case_key",
        "t_datetime_col": "event_time",
    }
    table_names = dict.fromkeys(
        ["_DEFAULT_local_P_TABLE_", "_DEFAULT_local_T_TABLE_"], "unreadable_events"
    )
    configs = [
        base_config | {"t_Table": "event_feed"},
        base_config | {"t_Table": "process_events"} | table_names,
    ]
    requests = [
        (run_id, datetime(2023, 4, 1), json.dumps({"raw_data_config": cfg}))
        for run_id, cfg in enumerate(configs)
    ]
    schema = "run_id bigint, requested_at timestamp_ntz, config string"
    local_table(spark, requests, schema).write.parquet(
        f"{tmp_path}/run_configs.parquet"
    )
    for name in ("process_cases", "process_events"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    # Write an intentionally corrupt Parquet file.
    (tmp_path / "event_feed.parquet").write_bytes(b"not a table" * 9)
    result_df = analyses.run_requested_analyses(spark, str(tmp_path)).select(
        "run_id", "status", "n_cases"
    )
    assert_rows_equal(
        result_df, [(0, "failed", None), (1, "ok", len(load_enriched_cases(odd_dir)))]
    )


def test_driver_analysis_wide(spark, data_dir):
    matrix = build_design_with_partners(data_dir)
    target = load_enriched_cases(data_dir).target
    regression = make_dense_regression(matrix, target)
    remaining_cols = list(matrix.columns.drop(list(regression.prune(0.4, 0.1))))
    while (
        remaining_cols
        and (least_significant := regression.ols(remaining_cols).weakest())[1] > 0.05
    ):
        remaining_cols.remove(least_significant[0])
    expected = brute_force.ols(matrix[remaining_cols], target).rows(
        "model", "n_cases", *INFERENCE_COLUMNS
    )
    assert_rows_equal(
        analyses.driver_analysis_wide(spark, data_dir), expected, TOLERANCE
    )


def test_wide_design_rank(spark, data_dir):
    matrix = build_design_with_partners(data_dir)
    actual = wide.wide_design_rank(spark, data_dir).collect()
    assert [row.matrix_rank for row in actual] == [
        brute_force.rank(matrix.iloc[:, : row.width]) for row in actual
    ]
    assert actual[-1].width == matrix.shape[1]


def test_nested_order_labels(spark):
    columns = ["c_custkey", "c_mktsegment", "c_nationkey", "n_regionkey"]
    dataset_dir = get_data_dir("sf0.001")
    join_sql = "orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey"
    orders = query_to_pandas(dataset_dir, f"FROM {join_sql}", "o_orderkey")[
        columns
    ].astype(str)
    matrix = brute_force.encode(orders, columns, set(columns), orders)
    reduction = reduce_to_full_rank(matrix.to_numpy(), 0.1)
    expected = [
        (name, index + 1, reduction.dropped[index], reduction.rank)
        for index, name in enumerate(matrix)
    ]
    assert reduction.dropped.sum() > 20
    assert_rows_equal(wide.nested_order_labels(spark, dataset_dir), expected)


def test_wait_effects(spark, data_dir):
    columns = ["partner", "day", "activity"]
    select_list = "partner, cut_time::DATE::VARCHAR AS day, activity, dur_out"
    sql = f"{WITH_LOG_SQL} SELECT {select_list} FROM steps JOIN cases USING (case_key) WHERE step_countdown > 0"
    waits = run_duckdb(data_dir, sql).to_pandas()
    matrix = brute_force.encode(waits, columns, set(columns), waits)
    regression = make_dense_regression(matrix, waits.dur_out / 3600)
    fit = regression.ols(list(matrix.columns.drop(list(regression.prune(0.4, 0.1)))))
    counts = [len(matrix), *matrix[list(fit.features)].sum().astype(int)]
    expected = zip(
        ["const", *fit.features], counts, map(defined, fit.coefficients), strict=True
    )
    assert_rows_equal(wide.wait_effects(spark, data_dir), list(expected), TOLERANCE)


def test_driver_analysis_strict(spark, data_dir):
    from_clause = f"FROM ({cohorts.STRICT_COHORT_SQL}) JOIN ({cohorts.REPETITIVE_CASES_SQL}) USING (case_key)"
    matrix = design(data_dir, f"SELECT case_key {from_clause}")
    fit, _ = brute_force.eliminate(
        matrix, load_enriched_cases(data_dir).target[matrix.index]
    )
    expected = fit.rows("model", "n_cases", *INFERENCE_COLUMNS)
    assert_rows_equal(
        analyses.driver_analysis_strict(spark, data_dir), expected, TOLERANCE
    )


def test_driver_analysis_binary(spark, data_dir):
    expected = fit_intake_model(load_enriched_cases(data_dir)).rows(
        "model", "n_cases", *INFERENCE_COLUMNS
    )
    assert_rows_equal(
        analyses.driver_analysis_binary(spark, data_dir), expected, TOLERANCE
    )


def test_driver_analysis_per_activity(spark, data_dir):
    matrix = brute_force.prune(design(data_dir))
    profile = query_to_pandas(data_dir, cohorts.ACTIVITY_PROFILE_SQL)
    expected = []
    for activity in WATCHED_ACTIVITIES:
        counts = profile[profile.activity == activity].cnt.reindex(
            matrix.index, fill_value=0
        )
        fit, _ = brute_force.eliminate(matrix, counts)
        expected += [
            (activity, *row) for row in fit.rows("model", *BRIEF_INFERENCE_COLUMNS)
        ]
    assert_rows_equal(
        analyses.driver_analysis_per_activity(spark, data_dir), expected, TOLERANCE
    )


def test_order_return_drivers(spark, data_dir):
    sql = """
        SELECT orders.*, count(*) AS step_count, (count(*) FILTER (l_returnflag = 'R') > 0)::INT AS target
        FROM orders JOIN lineitem ON o_orderkey = l_orderkey WHERE l_shipdate IS NOT NULL GROUP BY ALL"""
    orders = query_to_pandas(data_dir, sql, "o_orderkey")
    columns = ["step_count", "o_orderpriority", "o_orderstatus", "o_totalprice"]
    fit, _ = brute_force.eliminate(
        brute_force.encode(orders, columns, set(columns[1:3]), orders), orders.target
    )
    expected = fit.rows("model", "n_cases", *INFERENCE_COLUMNS)
    assert_rows_equal(
        analyses.order_return_drivers(spark, data_dir), expected, TOLERANCE
    )


def test_activity_drivers_of_span(spark, data_dir):
    case_keys = query_to_pandas(data_dir, cohorts.STRICT_COHORT_SQL).index
    profile = (
        query_to_pandas(data_dir, cohorts.ACTIVITY_PROFILE_SQL)
        .loc[case_keys]
        .dropna(subset="activity")
    )
    counts = (
        profile.pivot(columns="activity", values="cnt")
        .reindex(case_keys)
        .fillna(0)
        .add_prefix("cnt_")
    )
    fit = brute_force.ols(
        brute_force.prune(counts), load_enriched_cases(data_dir).span[case_keys]
    )
    n_nonzero = (counts.assign(const=1) != 0).sum()
    expected = [
        (term, n_nonzero[term], *stats)
        for term, *stats in fit.rows(*BRIEF_INFERENCE_COLUMNS)
    ]
    assert_rows_equal(
        analyses.activity_drivers_of_span(spark, data_dir), expected, TOLERANCE
    )


def test_score_new_cases(spark, data_dir):
    train_df = load_enriched_cases(data_dir)
    fit = fit_intake_model(train_df)
    new_df = query_to_pandas(
        data_dir, f"SELECT * FROM ({feeds.MERGED_CASES_SQL}) WHERE change = 'inserted'"
    )
    predictions = brute_force.predict(
        fit,
        brute_force.encode(
            new_df, INTAKE_ATTRIBUTES, INTAKE_CATEGORICAL_COLUMNS, train_df
        ),
    )
    n_unseen = sum(
        ~new_df[name].fillna("None").isin(train_df[name].fillna("None"))
        for name in INTAKE_CATEGORICAL_COLUMNS
    )
    assert n_unseen.max() > 0
    expected = [
        (key, fit.model, predictions[key], n_unseen[key]) for key in new_df.index
    ]
    assert_rows_equal(analyses.score_new_cases(spark, data_dir), expected, TOLERANCE)


def test_holdout_evaluation(spark, data_dir):
    cases = load_enriched_cases(data_dir)
    train_df = cases[cases.created_at < "2022-10-01"]
    holdout_df = cases[cases.created_at >= "2022-10-01"]
    scores = brute_force.predict(
        fit_intake_model(train_df),
        brute_force.encode(
            holdout_df, INTAKE_ATTRIBUTES, INTAKE_CATEGORICAL_COLUMNS, train_df
        ),
    )
    expected = []
    for month, score in scores.groupby(holdout_df.created_at.dt.strftime("%Y-%m")):
        actual = holdout_df.target[score.index].clip(upper=1)
        pairwise_diffs = np.subtract.outer(
            score[actual == 1].to_numpy(), score[actual == 0].to_numpy()
        )
        auc = (np.sign(pairwise_diffs).mean() + 1) / 2 if pairwise_diffs.size else None
        expected.append(
            (
                month,
                len(score),
                actual.mean(),
                score.mean(),
                ((score - actual) ** 2).mean(),
                auc,
            )
        )
    assert_rows_equal(analyses.holdout_evaluation(spark, data_dir), expected, TOLERANCE)


def test_driver_drift(spark, data_dir):
    cases = load_enriched_cases(data_dir)
    indicators = {
        "is_k03": cases.purchasing_group == "K03",
        "is_edi": cases.channel == "edi",
    }
    matrix = pd.DataFrame(
        {"some_ord1": cases.some_ord1.fillna(0), **indicators}
    ).astype(float)
    months = cases.created_at.dt.to_period("M")
    expected = []
    for month in months.unique():
        in_window = months.between(month - 5, month)
        if (
            in_window.sum() >= 20
            and np.linalg.matrix_rank(matrix[in_window].assign(const=1)) == 4
        ):
            fit = brute_force.ols(matrix[in_window], cases.target[in_window])
            expected += [
                (str(month), *row)
                for row in fit.rows("n_cases", *BRIEF_INFERENCE_COLUMNS)
            ]
    assert_rows_equal(analyses.driver_drift(spark, data_dir), expected, TOLERANCE)
