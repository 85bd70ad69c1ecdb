"""Process mining queries: control flow, trace variants, waiting times and workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseflow.mining import conformance, flow, intake, variants, waits, workload
from caseflow.operators.enrich import sequence_events
from caseflow.queries.invoices import REWORK, LOG_SPEC, invoice_log, new_store
from caseflow.queries.shared_sql import IS_REWORK_SQL, WITH_LOG_SQL, gap_sql


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directly-follows graph, with the frequency, case count and waiting time of each transition."""
    return flow.compute_transitions(invoice_log(spark, data_dir))


TRANSITIONS_SQL = f"""{WITH_LOG_SQL}
SELECT a.activity AS from_activity, b.activity AS to_activity, count(*) AS n_transitions,
       count(DISTINCT a.case_key) AS n_cases, sum(a.dur_out)::BIGINT AS sum_gap,
       avg(a.dur_out) AS avg_gap, max(a.dur_out) AS max_gap
FROM steps a JOIN steps b ON a.case_key = b.case_key AND a.step + 1 = b.step GROUP BY ALL"""


def activity_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of activities, count the cases that contain both and those in which one precedes the other."""
    return flow.compute_precedence(invoice_log(spark, data_dir))


PRECEDENCE_SQL = f"""{WITH_LOG_SQL},
reach AS (SELECT case_key, activity, min(step) AS low, max(step) AS high FROM steps GROUP BY ALL)
SELECT a.activity AS activity_a, b.activity AS activity_b, count(*) AS n_both,
       count(*) FILTER (a.low < b.high) AS n_some_before, count(*) FILTER (a.high < b.low) AS n_all_before
FROM reach a JOIN reach b ON a.case_key = b.case_key AND a.activity <> b.activity GROUP BY ALL"""


def rework_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rework rate and time spent in rework loops per purchasing group and activity."""
    return flow.rework(invoice_log(spark, data_dir), "purchasing_group")


REWORKED_ACTIVITIES_SQL = f"""{WITH_LOG_SQL}
SELECT purchasing_group, activity, count(DISTINCT case_key) AS n_cases,
       count(DISTINCT case_key) FILTER (distance IS NOT NULL) AS n_rework_cases,
       n_rework_cases / n_cases AS rework_rate, count(distance) AS n_redos,
       count(*) FILTER (distance = 1) AS n_immediate, coalesce(sum(loop_time), 0)::BIGINT AS sum_loop_time
FROM (
    SELECT *, step - lag(step) OVER w AS distance, {gap_sql("lag(event_time) OVER w", "event_time")} AS loop_time
    FROM steps WINDOW w AS (PARTITION BY case_key, activity ORDER BY step)
) JOIN cases USING (case_key)
GROUP BY purchasing_group, activity"""


def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases into variants by their full activity sequence, and rank the variants by frequency."""
    return variants.rank_variants(
        sequence_events(invoice_log(spark, data_dir)), LOG_SPEC
    )


VARIANTS_SQL = f"""{WITH_LOG_SQL},
traces AS (SELECT case_key, list(activity ORDER BY step) AS trace FROM steps GROUP BY case_key)
SELECT min(case_key) AS example_case, row_number() OVER (ORDER BY count(*) DESC, min(case_key)) AS variant_no,
       len(trace) AS step_count, trace[1] AS first_activity, trace[-1] AS last_activity, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER () AS case_share, avg(span) AS avg_span
FROM traces JOIN enriched USING (case_key) GROUP BY trace"""


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths of five consecutive activities with a relative frequency of at least 1 in 500."""
    paths = variants.find_frequent_paths(
        sequence_events(invoice_log(spark, data_dir)), LOG_SPEC, length=5, one_in=500
    )
    activity_columns = (
        col("path")[index].alias(f"activity_{index + 1}") for index in range(5)
    )
    return paths.select(
        *activity_columns, col("n_runs").alias("approx_count"), "n_total"
    )


FREQUENT_PATHS_SQL = f"""{WITH_LOG_SQL},
runs AS (
    SELECT activity AS activity_1, lead(activity, 1) OVER w AS activity_2, lead(activity, 2) OVER w AS activity_3,
           lead(activity, 3) OVER w AS activity_4, lead(activity, 4) OVER w AS activity_5
    FROM steps WINDOW w AS (PARTITION BY case_key ORDER BY step) QUALIFY lead(step, 4) OVER w IS NOT NULL
)
SELECT * FROM (SELECT *, count(*) AS approx_count, (SELECT count(*) FROM runs) AS n_total FROM runs GROUP BY ALL)
WHERE approx_count * 500 >= n_total"""


def activity_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each activity, count case starts and ends and summarize the waiting time until the next step."""
    return waits.find_bottlenecks(
        sequence_events(invoice_log(spark, data_dir)), LOG_SPEC
    )


BOTTLENECKS_SQL = f"""{WITH_LOG_SQL}
SELECT * EXCLUDE (waits), waits[(len(waits) + 1) // 2] AS median_wait,
       waits[(9 * len(waits) + 9) // 10] AS p90_wait, sum_wait / nullif(sum(sum_wait) OVER (), 0) AS wait_share
FROM (
    SELECT activity, count(*) AS n_events, count(*) FILTER (step = 1) AS n_starts,
           count(*) FILTER (step_countdown = 0) AS n_ends, sum(dur_out)::BIGINT AS sum_wait,
           list(dur_out ORDER BY dur_out) FILTER (step_countdown > 0) AS waits
    FROM steps GROUP BY activity
)"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of step duration for each activity."""
    return waits.estimate_duration_quantiles(
        sequence_events(invoice_log(spark, data_dir)), LOG_SPEC, (50, 90, 99)
    )


def slowest_cases_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest-running cases per purchasing group, each with its longest-waiting step."""
    return waits.find_slowest_cases(
        invoice_log(spark, data_dir), "purchasing_group", places=10
    )


SLOWEST_CASES_SQL = f"""{WITH_LOG_SQL}
SELECT case_key, purchasing_group,
       row_number() OVER (PARTITION BY purchasing_group ORDER BY span DESC, case_key)::INT AS place,
       span, dur_out AS longest_gap, step AS stuck_step, activity AS stuck_activity
FROM enriched LEFT JOIN (
    SELECT * FROM steps WHERE step_countdown > 0
    QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY dur_out DESC, step) = 1
) USING (case_key)
QUALIFY place <= 10"""


def time_to_first_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each case up to its first rework event."""
    return waits.summarize_before_target(invoice_log(spark, data_dir), REWORK)


LEAD_UP_SQL = f"""{WITH_LOG_SQL}
SELECT case_key, bool_or(step = stop) AS reached, count(*) FILTER (step < stop) AS n_before,
       count(DISTINCT activity) FILTER (step < stop) AS n_activities_before,
       max(activity) FILTER (step = stop - 1) AS last_before,
       {gap_sql("min(event_time)", "max(event_time) FILTER (step <= stop)")} AS elapsed
FROM (
    SELECT *, coalesce(min(step) FILTER ({IS_REWORK_SQL}) OVER (PARTITION BY case_key), n_steps + 1) AS stop
    FROM steps
)
GROUP BY case_key"""


def activity_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each activity's occurrences per case, to help choose thresholds."""
    return workload.compute_occurrence_quantiles(
        invoice_log(spark, data_dir), (25, 50, 75, 90, 99)
    )


COUNT_QUANTILES_SQL = f"""{WITH_LOG_SQL}
SELECT activity, n AS n_cases, counts[(25 * n + 99) // 100] AS p25, counts[(50 * n + 99) // 100] AS p50,
       counts[(75 * n + 99) // 100] AS p75, counts[(90 * n + 99) // 100] AS p90,
       counts[(99 * n + 99) // 100] AS p99, counts[n] AS max_count
FROM (SELECT activity, count(*) AS n, list(cnt ORDER BY cnt) AS counts FROM profile GROUP BY activity)"""


def monthly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, elapsed time and rework by case start month and purchasing group."""
    return workload.compute_monthly_throughput(
        invoice_log(spark, data_dir), "purchasing_group", REWORK
    )


MONTHLY_THROUGHPUT_SQL = f"""{WITH_LOG_SQL}
SELECT strftime(created_at, '%Y-%m') AS start_month, purchasing_group, count(*) AS n_cases,
       sum(step_count)::BIGINT AS n_events, avg(span) AS avg_span,
       list(span ORDER BY span)[(count(*) + 1) // 2] AS median_span,
       sum(target)::BIGINT AS sum_target, avg((target > 0)::INT) AS target_rate
FROM enriched GROUP BY ALL"""


def open_cases_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, finished and open cases for each calendar day."""
    return workload.count_daily_open_cases(invoice_log(spark, data_dir))


OPEN_CASES_SQL = f"""{WITH_LOG_SQL},
stays AS (SELECT created_at::DATE AS opened, last_at::DATE AS closed FROM enriched),
days AS (SELECT unnest(generate_series(min(opened), max(closed), INTERVAL 1 DAY))::DATE AS day FROM stays)
SELECT day, count(*) FILTER (opened = day) AS n_started, count(*) FILTER (closed = day) AS n_finished,
       count(opened) AS n_open, avg(day - opened) AS avg_age_days
FROM days LEFT JOIN stays ON day BETWEEN opened AND closed GROUP BY day"""


def approx_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active cases per purchasing group and day over a trailing 30-day window."""
    return workload.estimate_active_cases(
        invoice_log(spark, data_dir), "purchasing_group", days=30
    )


def partner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate case and event volume, rework, elapsed time and booked amounts by business partner."""
    case_amounts = ["tax_total"]
    event_amounts = ["summer_eur", "winter_eur"]
    totals = workload.roll_up_by_group(
        invoice_log(spark, data_dir), "partner", REWORK, case_amounts, event_amounts
    )
    return totals.withColumns(
        {name: col(name).cast("decimal(24,2)") for name in case_amounts + event_amounts}
    )


PARTNER_TOTALS_SQL = f"""{WITH_LOG_SQL}
SELECT partner, count(*) AS n_cases, sum(step_count)::BIGINT AS n_events, sum(target)::BIGINT AS sum_target,
       avg(span) AS avg_span, coalesce(sum(tax_total), 0)::DECIMAL(24, 2) AS tax_total,
       coalesce(sum(summer), 0)::DECIMAL(24, 2) AS summer_eur,
       coalesce(sum(winter), 0)::DECIMAL(24, 2) AS winter_eur
FROM enriched
JOIN (SELECT case_key, sum(summer_eur) AS summer, sum(winter_eur) AS winter FROM steps GROUP BY case_key)
    USING (case_key)
GROUP BY partner"""


def usual_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity transitions that occur in at least 5% of cases."""
    return conformance.discover_reference_process(invoice_log(spark, data_dir)).moves()


FREQUENT_TRANSITIONS_SQL = f"""{WITH_LOG_SQL},
moves AS (
    SELECT case_key, step = 1 AS from_start, lag(activity) OVER (PARTITION BY case_key ORDER BY step) AS from_activity,
           activity AS to_activity, false AS to_end FROM steps
    UNION SELECT case_key, false, activity, NULL, true FROM steps WHERE step_countdown = 0
)
SELECT from_start, from_activity, to_activity, to_end, count(*) AS n_cases FROM moves
GROUP BY ALL HAVING 20 * n_cases >= (SELECT count(*) FROM enriched)"""


def case_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reference process and measure how far each case's full trace deviates from it."""
    reference_process = conformance.discover_reference_process(
        invoice_log(spark, data_dir)
    )
    with new_store(spark).update() as update:
        update.replace("usual_process", reference_process.moves())
        return update.replace("conformance", reference_process.conformance())


def case_intake_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchasing group's workload and the partner's rework history as of each case's start."""
    return intake.compute_intake_context(
        invoice_log(spark, data_dir), "purchasing_group", "partner", REWORK
    )


INTAKE_CONTEXT_SQL = f"""{WITH_LOG_SQL},
rework AS (SELECT case_key, cut_time FROM steps WHERE {IS_REWORK_SQL}),
workload AS (
    SELECT a.case_key, count(b.case_key) AS group_open FROM enriched a LEFT JOIN enriched b
    ON a.purchasing_group IS NOT DISTINCT FROM b.purchasing_group
       AND b.created_at < a.created_at AND b.last_at >= a.created_at GROUP BY ALL
)
SELECT a.case_key, a.created_at, group_open, count(DISTINCT b.case_key) AS partner_cases,
       count(r.case_key) AS partner_rework,
       count(DISTINCT r.case_key) / nullif(partner_cases, 0) AS partner_rework_share,
       {gap_sql("max(b.created_at)", "a.created_at")} AS since_partner_case
FROM enriched a JOIN workload USING (case_key)
LEFT JOIN enriched b ON a.partner IS NOT DISTINCT FROM b.partner AND b.created_at < a.created_at
LEFT JOIN rework r ON r.case_key = b.case_key AND r.cut_time < a.created_at
GROUP BY a.case_key, a.created_at, group_open"""
