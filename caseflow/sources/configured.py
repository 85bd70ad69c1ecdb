"""Open the data source specified in the run configuration."""

from pyspark.sql import SparkSession

from caseflow.config import RunConfig
from caseflow.log import ProcessLog, bind_log
from caseflow.runtime import materialize
from caseflow.sources.database import read_source
from caseflow.sources.line_files import read_lines_without_headers
from caseflow.sources.mock import build_mock_log, generate_mock_records
from caseflow.sources.tables import read_table


def open_source(
    spark: SparkSession, config: RunConfig, data_dir: str | None = None
) -> ProcessLog:
    """Load the configured process log from the first source that applies:

    1. in mock mode, the CSV files in ``data_dir``;
    2. the database at the configured connection, which is read exactly once;
    3. the Parquet tables in ``data_dir``;
    4. the tables in the session catalog.
    """
    if config.mockup:
        if data_dir is None:
            raise ValueError("mock mode needs a folder of CSV files")
        return build_mock_log(
            generate_mock_records(read_lines_without_headers(spark, data_dir)),
            config.spec,
        )
    table_names = (config.source_cases, config.source_events)
    if config.connection:
        cases, events = map(materialize, read_source(spark, config))
    elif data_dir:
        cases, events = (read_table(spark, data_dir, name) for name in table_names)
    else:
        cases, events = (spark.table(name) for name in table_names)
    return bind_log(cases, events, config.spec)
