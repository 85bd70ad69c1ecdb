"""Read and write text files as rows of ``file_name``, ``line_no`` and ``line_text``.

A file is either a regular file of any size or a set of chunks under a ``file_name=<name>`` partition directory,
which lets Spark write it in parallel.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    url_decode,
    url_encode,
)

from caseflow.runtime import materialize

LINES_PER_CHUNK = 32_768


def write_line_files(
    lines: DataFrame,
    path: str,
    lines_per_piece: int = LINES_PER_CHUNK,
    compression: str | None = None,
) -> None:
    """Write archived lines to a new directory as chunked text files, each sorted by ``line_no``."""
    chunked_df = lines.withColumns(
        {
            "file_name": url_encode("file_name"),
            "piece": call_function("div", col("line_no"), lit(lines_per_piece)),
        }
    )
    sorted_df = chunked_df.repartition("file_name", "piece").sortWithinPartitions(
        "file_name", "piece", "line_no"
    )
    sorted_df.select("file_name", "piece", "line_text").write.partitionBy(
        "file_name", "piece"
    ).text(path, compression)


def read_lines_without_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of UTF-8 files as numbered lines, dropping each file's header (line 1).

    Large files are read as parallel input splits. A line's number is its position within its split plus the
    line count of all preceding splits.
    """
    text_df = spark.read.text(path)
    if "piece" in text_df.columns:
        text_df = spark.read.schema(
            "value string, file_name string, piece bigint"
        ).text(path)
        file_name = url_decode(coalesce("file_name", lit("")))
        chunk = col("piece")
    else:
        file_name = col("_metadata.file_name")
        chunk = lit(0)
    split_key = struct(
        file_name.alias("file_name"),
        chunk.alias("piece"),
        col("_metadata.file_block_start"),
    )
    # IDs are consecutive within a split. Materialize them so that both reads below see the same values.
    indexed_df = text_df.select(
        split_key.alias("split"), monotonically_increasing_id().alias("id"), "value"
    )
    lines = materialize(indexed_df, compact=True)

    preceding_splits = (
        Window.partitionBy("split.file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_no = coalesce(F.sum("n_lines").over(preceding_splits), lit(0)) + 1
    offsets = (
        lines.groupBy("split")
        .agg(count("*").alias("n_lines"), F.min("id").alias("first_id"))
        .select("split", (first_line_no - col("first_id")).alias("offset"))
    )
    numbered_df = lines.join(materialize(offsets), "split").withColumn(
        "line_no", col("id") + col("offset")
    )
    return numbered_df.filter("line_no > 1").select(
        "split.file_name", "line_no", col("value").alias("line_text")
    )


def skip_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's header, which is its first archived line."""
    header_keys = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return lines.join(materialize(header_keys), ["file_name", "line_no"], "left_anti")
