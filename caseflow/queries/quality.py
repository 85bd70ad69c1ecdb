"""Validation and data quality checks for run configurations and raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caseflow.operators.enrich import compute_case_extents
from caseflow.operators.quality import (
    estimate_label_counts,
    integrity_report,
    find_misaligned_keys,
)
from caseflow.queries.invoices import invoice_log
from caseflow.queries.shared_sql import WITH_LOG_SQL
from caseflow.runtime import new_scratch_path
from caseflow.sources.run_log import read_run_log, record_requests
from caseflow.sources.tables import read_table


def run_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request and return the log entries of accepted requests along with the rejected requests."""
    log_dir = new_scratch_path(spark, "run-log")
    rejected_requests = record_requests(
        read_table(spark, data_dir, "run_configs"), log_dir
    )
    return read_run_log(spark, log_dir).unionByName(rejected_requests)


def log_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that are retained, dropped, duplicated or tied on event time."""
    return integrity_report(invoice_log(spark, data_dir), "event_id")


LOG_INTEGRITY_SQL = f"""{WITH_LOG_SQL},
found AS (
    SELECT CASE WHEN case_key IS NULL THEN 'event_no_key'
                WHEN case_key NOT IN (SELECT case_key FROM cases) THEN 'event_unknown_key'
                WHEN event_time IS NULL THEN 'event_no_time' ELSE 'event_kept' END AS finding, case_key
    FROM process_events
    UNION ALL SELECT 'event_repeat', case_key FROM process_events
              QUALIFY row_number() OVER (PARTITION BY event_id) > 1
    UNION ALL SELECT 'event_tied', case_key FROM steps
              QUALIFY row_number() OVER (PARTITION BY case_key, event_time) > 1
    UNION ALL SELECT 'case_repeat', case_key FROM process_cases
              QUALIFY row_number() OVER (PARTITION BY case_key) > 1
    UNION ALL SELECT if(case_key IN (SELECT case_key FROM steps), 'case_kept', 'case_no_events'), case_key
              FROM cases
),
findings(finding) AS (
    VALUES ('event_no_key'), ('event_unknown_key'), ('event_no_time'), ('event_kept'), ('event_repeat'),
           ('event_tied'), ('case_repeat'), ('case_kept'), ('case_no_events')
)
SELECT finding, count(found.finding) AS n_rows, count(DISTINCT case_key) AS n_keys
FROM findings LEFT JOIN found USING (finding) GROUP BY finding"""


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the case keys that do not match one-to-one between the measures and the log's targets."""
    targets = compute_case_extents(invoice_log(spark, data_dir))
    return find_misaligned_keys(
        read_table(spark, data_dir, "case_measures"), targets, "case_key"
    )


MISALIGNED_KEYS_SQL = f"""{WITH_LOG_SQL}
SELECT case_key, coalesce(n, 0) AS feature_rows, (step_count IS NOT NULL)::BIGINT AS target_rows,
       CASE WHEN feature_rows = 0 THEN 'no_features' WHEN target_rows = 0 THEN 'no_target'
            ELSE 'repeated' END AS problem
FROM (SELECT case_key, count(*) AS n FROM case_measures GROUP BY case_key) FULL JOIN enriched USING (case_key)
WHERE feature_rows <> 1 OR target_rows <> 1"""


def approx_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column to find those with too many distinct values to encode."""
    case_label_counts, event_label_counts = (
        estimate_label_counts(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("process_cases", "process_events")
    )
    return case_label_counts.union(event_label_counts)
