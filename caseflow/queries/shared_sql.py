"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB versions of the queries."""


def gap_sql(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, truncated to a multiple of 1500."""
    return f"(date_diff('microsecond', {start}, {end}) // 1500000000 * 1500)"


def parsed_time_sql(column: str) -> str:
    """Return SQL that parses a timestamp string at full precision, yielding null if it is invalid."""
    formats = [
        f"{date_format}{time_format}"
        for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y")
        for time_format in ("", " %H:%M:%S", " %H:%M:%S.%f")
    ]
    parsed = f"try_strptime(replace(trim({column}, ' '), 'T', ' '), {formats})"
    pattern = (
        r" *(\d{4}.\d\d.\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d:[0-5]\d(\.\d{1,6})?)? *"
    )
    return f"if(regexp_full_match({column}, '{pattern}') AND year({parsed}) BETWEEN 1678 AND 2261, {parsed}, NULL)"


IS_REWORK_SQL = "coalesce(activity IN ('act_qqrr_', 'act_rrss_'), false)"
IS_WATCHED_SQL = "activity IN ('act_qqrr_', 'act_rrss_', 'act_qrrs_', 'act_ppqq_', 'act_qrrr_', 'act_sstt_')"

# Defines the `steps`, `enriched` and `profile` CTEs. Requires preceding `cases` and `raw_events` CTEs.
ENRICHMENT_SQL = f"""
neighboured AS (
    SELECT *, row_number() OVER w AS step, count(*) OVER (PARTITION BY case_key) AS n_steps,
           coalesce(lag(event_time) OVER w, event_time) AS prev_time,
           coalesce(lead(event_time) OVER w, event_time) AS next_time
    FROM raw_events SEMI JOIN cases USING (case_key)
    WHERE event_time IS NOT NULL
    WINDOW w AS (PARTITION BY case_key ORDER BY event_time, event_id)
),
steps AS (
    SELECT *, date_trunc('second', event_time) AS cut_time, n_steps - step AS step_countdown,
           {gap_sql("prev_time", "event_time")} AS dur_in, {gap_sql("event_time", "next_time")} AS dur_out,
           dur_in + dur_out AS duration
    FROM neighboured
),
enriched AS (
    SELECT * FROM (
        SELECT case_key, min(cut_time) AS created_at, max(cut_time) AS last_at, count(*) AS step_count,
               avg(duration) AS avg_step_duration, max(duration) AS max_step_duration,
               sum(duration)::BIGINT AS sum_step_duration, {gap_sql("created_at", "last_at")} AS span,
               count(*) FILTER ({IS_REWORK_SQL}) AS target
        FROM steps GROUP BY case_key
    ) JOIN cases USING (case_key)
),
profile AS (
    SELECT case_key, activity, count(*) AS cnt, sum(duration)::BIGINT AS sum_dur,
           sum(dur_in)::BIGINT AS sum_dur_in, sum(dur_out)::BIGINT AS sum_dur_out
    FROM steps GROUP BY case_key, activity
)"""

WITH_LOG_SQL = f"""
WITH cases AS (SELECT DISTINCT * FROM process_cases),
raw_events AS (SELECT * FROM process_events), {ENRICHMENT_SQL}"""

CASE_STATISTICS_SQL = "case_key, created_at, last_at, step_count, avg_step_duration, max_step_duration, sum_step_duration"
CASE_ATTRIBUTES_SQL = (
    "channel, cost_code, currency, current_total, due_date, item_count, note, partner, "
    "purchasing_group, some_ord1, tax_total"
)
