"""Export enriched cases as CSV."""

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseflow.log import LogSpec
from caseflow.operators.timeline import number_cases
from caseflow.runtime import materialize
from caseflow.sources import files
from caseflow.sources.csv_tables import read_csv, write_csv

# The leading underscore makes data file readers skip this file, as with the staging and archive directories.
_SCHEMA_FILE = "_schema.json"


def export_cases(cases: DataFrame, spec: LogSpec, root: str) -> str:
    """Write materialized cases to ``<root>/cases`` as CSV files sorted by ``row_id``, and return that path.

    Output is staged and moved into place only when complete. Any previous export is archived under ``_earlier``.
    """
    spark = cases.sparkSession
    export_id = uuid.uuid4().hex
    export_dir = f"{root}/cases"
    staging_dir = f"{root}/_drafts/{export_id}"
    # Materialize first: orderBy samples its input, which would otherwise compute the row numbers twice.
    numbered_df = materialize(number_cases(cases, spec))
    write_csv(numbered_df.orderBy("row_id"), staging_dir)
    files.write_text_atomically(
        spark, f"{staging_dir}/{_SCHEMA_FILE}", numbered_df.schema.json()
    )
    if files.exists(spark, export_dir):
        files.move(
            spark,
            export_dir,
            f"{root}/_earlier/{datetime.now():%Y%m%d-%H%M%S}-{export_id}",
        )
    files.move(spark, staging_dir, export_dir)
    return export_dir


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a CSV export using its saved schema."""
    return read_csv(
        spark,
        export_dir,
        StructType.fromJson(
            json.loads(files.read_text(spark, f"{export_dir}/{_SCHEMA_FILE}"))
        ),
    )
