"""Table configuration and activity codes for the invoice-approval process."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from caseflow.config import RunConfig
from caseflow.log import LogSpec, ProcessLog
from caseflow.operators.cohorts import ActivityConstraints, CaseConstraints, Target
from caseflow.plans.snapshots import Snapshot
from caseflow.runtime import new_scratch_path
from caseflow.sources.configured import open_source
from caseflow.sources.store import TableStore
from caseflow.sources.tables import read_table

LOG_SPEC = LogSpec(
    case="case_key", time="event_time", activity="activity", tiebreak=("event_id",)
)
CONFIG = RunConfig("process_cases", "process_events", LOG_SPEC)

# Activity codes used by the jobs.
QUESTION = "act_qqrr_"
SENT_BACK = "act_rrss_"
ANSWER = "act_qrrs_"
REVIEW = "act_ppqq_"
REMINDER = "act_qrrr_"
POSTING = "act_sstt_"
WATCHED_ACTIVITIES = (QUESTION, SENT_BACK, ANSWER, REVIEW, REMINDER, POSTING)

REWORK = Target((QUESTION, SENT_BACK))
ANY_REWORK = Target((QUESTION, SENT_BACK), binary=True)

IN_PERIOD_CONSTRAINTS = CaseConstraints(
    created_from=datetime(2010, 1, 1),
    finished_before=datetime(2023, 1, 1),
    steps_above=1,
    duration_above=0,
)
REPETITIVE_CONSTRAINTS = ActivityConstraints(
    WATCHED_ACTIVITIES, count_above=2, duration_above=2
)

# Free-text and identifier columns are not suitable as features.
NON_FEATURE_COLUMNS = ("note", "partner")

MEASURES = tuple(f"m{number:02d}" for number in range(1, 37))


def invoice_log(spark: SparkSession, data_dir: str) -> ProcessLog:
    """Load the raw cases and events as a process log."""
    return open_source(spark, CONFIG, data_dir)


def distinct_cases(
    spark: SparkSession, data_dir: str, table_name: str = "process_cases"
) -> DataFrame:
    """Read a case-level table and deduplicate it by case key, since overlapping extracts produce duplicates."""
    return read_table(spark, data_dir, table_name).dropDuplicates([LOG_SPEC.case])


def new_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in the scratch directory."""
    return TableStore(spark, new_scratch_path(spark, "store"))


def new_snapshot(spark: SparkSession, config: RunConfig = CONFIG) -> Snapshot:
    """Return an unbuilt snapshot for today's date in the scratch directory."""
    return Snapshot(spark, new_scratch_path(spark, "store"), config, date.today())
