"""Read and write bucketed, sorted Spark tables at a caller-specified path.

Joins, aggregations and windows on the bucket key need no shuffle. Spark only gets bucketing metadata from a catalog,
so a table is registered temporarily while it is written or opened. It is external, so dropping it keeps its files.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseflow.functions.columns import column, quoted
from caseflow.runtime import compact_writer, new_scratch_path
from caseflow.sources.files import hadoop_path

_ROWS_PER_BUCKET = 2_000_000
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


@dataclass(frozen=True)
class BucketSpec:
    """A table layout of ``count`` buckets hashed by ``key``, each sorted by ``key`` and then by ``order``."""

    count: int
    key: str
    order: Sequence[str] = ()

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key into one partition per bucket."""
        return df.repartition(self.count, column(self.key))

    def write(self, df: DataFrame, path: str) -> None:
        """Write one file per bucket to a new directory. Input already partitioned this way is not shuffled again."""
        self._save(self.deal(df), path)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a bucketed scratch table without a shuffle; each task writes its own bucket files."""
        path = new_scratch_path(df.sparkSession, "buckets")
        self._save(df, path)
        return self.read(df.sparkSession, path, df.schema)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed table written by this or an earlier session."""
        location = (
            _to_absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        sort_columns = ", ".join(map(quoted, [self.key, *self.order]))
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({quoted(self.key)}) "
                f"SORTED BY ({sort_columns}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

    def _save(self, df: DataFrame, path: str) -> None:
        writer = compact_writer(df).bucketBy(self.count, self.key)
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.sortBy(self.key, *self.order).saveAsTable(
                table_name, "parquet", path=_to_absolute_path(df.sparkSession, path)
            )


def compute_bucket_count(spark: SparkSession, n_rows: float) -> int:
    """Return enough buckets to use all cores and fit each bucket in one task, capped at Spark's limit."""
    target_count = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _ROWS_PER_BUCKET)
    )
    return min(target_count, int(spark.conf.get(_MAX_BUCKETS_SETTING)))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.caseflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _to_absolute_path(spark: SparkSession, location: str) -> str:
    """Fully qualify a path, since the catalog would resolve a relative one against its warehouse directory."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()
