"""Read full tables from a relational database with partitioned JDBC reads."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField, TimestampNTZType

from caseflow.config import ConfigError, RunConfig
from caseflow.functions.columns import column
from caseflow.sources.store import TableStore

# SQL that formats a timestamp as an ISO string: the standard cast, with overrides by JDBC subprotocol.
_TIME_AS_TEXT = "CAST({} AS VARCHAR(40))"
_TIME_AS_TEXT_BY_PROTOCOL = {"sqlserver": "CONVERT(VARCHAR(40), {}, 121)"}

# SQL that ranks a column's values in the database's sort order, and a cast that makes large text types comparable.
_ROW_NUMBER_SQL = "SELECT {value} AS cut, ROW_NUMBER() OVER (ORDER BY {value}) AS place FROM {table} WHERE {value} IS NOT NULL"
_ROW_NUMBER_SQL_BY_PROTOCOL = {
    "derby": "SELECT cut, ROW_NUMBER() OVER () AS place "
    "FROM (SELECT {value} AS cut FROM {table} WHERE {value} IS NOT NULL ORDER BY 1) sorted"
}
_LARGE_TEXT_TYPE_PATTERN = "CLOB|LONG VARCHAR"
_COMPARABLE_TEXT_CAST = "CAST({} AS VARCHAR(255))"


@dataclass(frozen=True)
class Database:
    """A JDBC source, which must be reachable from every executor.

    Attributes:
        url: The JDBC URL.
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
        connections: The number of parallel connections used to read a table.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = RunConfig.connections

    def __post_init__(self) -> None:
        if not self.url.startswith("jdbc:"):
            raise ConfigError("incomplete", "the connection SQL_URI must be a JDBC URL")

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table, preserving its column types; fail if it does not exist.

        The read is range-partitioned on the quantiles of ``partition_column``, a numeric or string column. It
        defaults to the first column that splits the rows evenly, trying ``keys`` first. Timestamps are transferred
        as strings, because JDBC would convert them through the JVM time zone.
        """
        schema = self._load(spark, table).schema
        timestamp_columns = [
            f.name for f in schema if isinstance(f.dataType, TimestampNTZType)
        ]
        cast_template = _TIME_AS_TEXT_BY_PROTOCOL.get(self._protocol, _TIME_AS_TEXT)
        select_list = ", ".join(
            (
                f"{cast_template.format(_quote_identifier(name))} AS {_quote_identifier(name)}"
                if name in timestamp_columns
                else _quote_identifier(name)
            )
            for name in schema.names
        )
        fields = (
            [schema[partition_column]]
            if partition_column
            else sorted(schema, key=lambda f: f.name not in keys)
        )
        predicates = self._split(
            spark,
            table,
            [f for f in fields if isinstance(f.dataType, NumericType | StringType)],
        )
        df = self._load(
            spark, f"(SELECT {select_list} FROM {table}) source_rows", predicates
        )
        return df.withColumns(
            {name: column(name).cast("timestamp_ntz") for name in timestamp_columns}
        )

    @property
    def _protocol(self) -> str:
        return self.url.split(":")[1]

    def _split(
        self, spark: SparkSession, table: str, candidates: Sequence[StructField]
    ) -> list[str] | None:
        """Build predicates that match each row exactly once: ranges of the least skewed column, plus its nulls."""
        best_expr, best_bounds = None, []
        for candidate in candidates if self.connections > 1 else ():
            is_large_text = re.search(
                _LARGE_TEXT_TYPE_PATTERN, candidate.metadata.get("jdbcClientType", "")
            )
            column_expr = (_COMPARABLE_TEXT_CAST if is_large_text else "{}").format(
                _quote_identifier(candidate.name)
            )
            if len(bounds := self._quantiles(spark, table, column_expr)) > len(
                best_bounds
            ):
                best_expr, best_bounds = column_expr, bounds
            if len(bounds) == self.connections - 1:
                break
        if not best_bounds:
            return None
        # Each range excludes all earlier ones, so no row is read twice regardless of the database's collation.
        below, at_or_above = (
            [f"{best_expr} {op} {bound}" for bound in best_bounds] for op in ("<", ">=")
        )
        ranges = (
            " AND ".join([*at_or_above[:i], *below[i : i + 1]])
            for i in range(len(best_bounds) + 1)
        )
        return [*ranges, f"{best_expr} IS NULL"]

    def _quantiles(
        self, spark: SparkSession, table: str, column_expr: str
    ) -> list[str]:
        """Return the lower bound of each partition after the first. Nulls and duplicates can yield fewer bounds."""
        (n_rows,) = self._load(
            spark, f"(SELECT COUNT(*) AS n_rows FROM {table}) counted"
        ).first()
        row_numbers = ", ".join(
            str(1 + int(n_rows) * i // self.connections)
            for i in range(1, self.connections)
        )
        ranked_sql = _ROW_NUMBER_SQL_BY_PROTOCOL.get(
            self._protocol, _ROW_NUMBER_SQL
        ).format(value=column_expr, table=table)
        bounds_df = self._load(
            spark,
            f"(SELECT place, cut FROM ({ranked_sql}) ranked WHERE place IN ({row_numbers})) cuts",
        )
        return list(
            dict.fromkeys(
                _to_sql_literal(bound) for _, bound in sorted(bounds_df.collect())
            )
        )

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        jdbc_options = {
            "fetchsize": 10_000,
            **self.options,
            "preferTimestampNTZ": "true",
        }
        properties = {name: str(value) for name, value in jdbc_options.items()}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def read_source(spark: SparkSession, config: RunConfig) -> tuple[DataFrame, DataFrame]:
    """Return the configured case and event tables. Every action on them queries the database again."""
    database = Database(
        config.connection or "", config.connection_options, config.connections
    )
    spec = config.spec
    cases = database.read(
        spark, config.source_cases, config.case_split, keys=[spec.case]
    )
    return cases, database.read(
        spark, config.source_events, config.event_split, keys=spec.tiebreak
    )


def import_source(config: RunConfig, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Load the raw case and event tables into a store in full, and return the stored copies.

    Both are committed atomically under their source names.
    """
    cases, events = read_source(store.spark, config)
    with store.update() as update:
        return update.replace(config.source_cases, cases), update.replace(
            config.source_events, events
        )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_sql_literal(bound: object) -> str:
    """Format a partition bound as a SQL literal.

    Strings are truncated before any character that dialects escape differently, which only shifts the bound.
    """
    if not isinstance(bound, str):
        return str(bound)
    return "'" + re.match(r"[^\\\x00-\x1f]{0,200}", bound)[0].replace("'", "''") + "'"
