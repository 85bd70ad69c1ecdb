"""Standardise case date attributes to months, regardless of their input format."""

from pyspark.sql import DataFrame

from caseflow.features.kinds import MONTH, infer_kinds, get_text_columns
from caseflow.functions.columns import column
from caseflow.functions.times import month_of, parse_time
from caseflow.operators.date_forms import (
    ALL_FORMATS,
    DateFormatCandidates,
    detect_date_formats,
)
from caseflow.runtime import local_table
from caseflow.sources.store import TableStore


def standardise_dates(
    cases: DataFrame,
    key: str,
    store: TableStore,
    candidates: DateFormatCandidates = ALL_FORMATS,
) -> DataFrame:
    """Convert text columns containing only dates to ``yyyy-MM``, publish the cases, and return a format report.

    ``cases`` should be materialized. The ``date_forms`` report has one row per text column and date format, with the
    column's ``kind``. A non-zero ``n_guessed`` means that day and month may have been swapped.
    """
    spark = cases.sparkSession
    text_cols = get_text_columns(cases, [name for name in cases.columns if name != key])
    detected = detect_date_formats(cases, text_cols, candidates)
    kinds = infer_kinds(cases, text_cols, forms=detected.patterns)
    date_formats = {
        name: formats
        for name, formats in detected.patterns.items()
        if kinds[name] == MONTH
    }
    month_exprs = {
        name: month_of(parse_time(column(name), formats))
        for name, formats in date_formats.items()
    }
    formats_df = detected.report(spark, with_clocks=False)
    report_df = formats_df.join(
        local_table(spark, kinds.items(), "column_name string, kind string"),
        "column_name",
    )
    with store.update() as update:
        update.replace("cases", cases.withColumns(month_exprs))
        return update.replace(
            "date_forms",
            report_df.select(
                *formats_df.columns[:2], "kind", *formats_df.columns[2:]
            ).coalesce(1),
        )
