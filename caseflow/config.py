"""Parsing and validation of the JSON run configuration."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from hashlib import sha256
from typing import NoReturn, Self

from caseflow.log import LogSpec

# Required keys in ``raw_data_config``: the case table, case key, event table and event timestamp column.
_REQUIRED_KEYS = ("p_Table", "p_index_col", "t_Table", "t_datetime_col")


class ConfigError(ValueError):
    """Raised for an invalid configuration; ``status`` is ``bad_json`` or ``incomplete``."""

    def __init__(self, status: str, detail: str) -> None:
        super().__init__(f"{status}: {detail}")
        self.status = status


@dataclass(frozen=True)
class RunConfig:
    """Source and snapshot settings for a run.

    Attributes:
        source_cases: Name of the source case table.
        source_events: Name of the source event table.
        spec: Column mapping for the source tables.
        folder: Store directory that isolates this configuration's daily snapshots from all others.
        case_table: Name of the enriched case table in the snapshot.
        event_table: Name of the enriched event table in the snapshot.
        connection: JDBC URL, if the source is a database.
        connections: Number of concurrent JDBC connections used to read a table.
        connection_options: Additional Spark JDBC options, such as ``user`` and ``password``.
        case_split: Partition column for parallel JDBC reads of the case table; chosen automatically by default.
        event_split: Partition column for parallel JDBC reads of the event table; chosen automatically by default.
        strict_times: Fail on a missing or unparseable event timestamp instead of quarantining the event.
        mockup: Build a mock log from CSV files instead of reading the source.
        debug: Enable debug logging.
        analysis: The ``analysis`` section, passed to ``AnalysisSpec.from_settings``.
    """

    source_cases: str
    source_events: str
    spec: LogSpec
    folder: str | None = None
    case_table: str = "properties"
    event_table: str = "timeseries"
    connection: str | None = field(default=None, repr=False)
    connections: int = 8
    connection_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    case_split: str | None = None
    event_split: str | None = None
    strict_times: bool = False
    mockup: bool = False
    debug: bool = False
    analysis: Mapping = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str | None) -> Self:
        """Parse and validate a JSON configuration, applying defaults.

        Keys are case-sensitive, and duplicate keys use the last value. ``MOCKUP`` and ``DEBUG`` are
        enabled whenever they are present at the top level or in ``raw_data_config``, regardless of value.
        """
        document = _parse_json_object(text)
        source = document.get("raw_data_config")
        if not isinstance(source, dict):
            raise ConfigError("incomplete", "raw_data_config must be an object")
        str_settings = {
            key: value for key, value in source.items() if isinstance(value, str)
        }
        if missing := [key for key in _REQUIRED_KEYS if not str_settings.get(key)]:
            raise ConfigError("incomplete", f"raw_data_config lacks {missing}")
        tiebreak = (
            (str_settings["t_tiebreak_col"],)
            if str_settings.get("t_tiebreak_col")
            else ()
        )
        activity = str_settings.get("t_activity_col") or "activity"
        formats, jdbc_options = source.get("t_datetime_formats"), source.get(
            "SQL_OPTIONS"
        )
        formats = tuple(
            fmt
            for fmt in (formats if isinstance(formats, list) else [formats])
            if isinstance(fmt, str)
        )
        time_options = {
            "time_forms": formats,
            "discover_times": bool(source.get("t_datetime_discover")),
        }
        return cls(
            source_cases=str_settings["p_Table"],
            source_events=str_settings["t_Table"],
            spec=LogSpec(
                str_settings["p_index_col"],
                str_settings["t_datetime_col"],
                activity,
                tiebreak,
                **time_options,
            ),
            folder=str_settings.get("_DEFAULT_local_TMP_FOLDER_"),
            case_table=str_settings.get("_DEFAULT_local_P_TABLE_", cls.case_table),
            event_table=str_settings.get("_DEFAULT_local_T_TABLE_", cls.event_table),
            connection=str_settings.get("SQL_URI"),
            connections=source.get("SQL_CONNECTIONS") or cls.connections,
            connection_options=jdbc_options if isinstance(jdbc_options, dict) else {},
            case_split=str_settings.get("p_split_col"),
            event_split=str_settings.get("t_split_col"),
            strict_times=bool(source.get("t_datetime_strict")),
            mockup="MOCKUP" in document or "MOCKUP" in source,
            debug="DEBUG" in document or "DEBUG" in source,
            analysis=document.get("analysis") or {},
        )

    def folder_on(self, day: date) -> str:
        """Return the store directory for the given day's snapshot."""
        return day.isoformat() if self.folder is None else self.folder


def hash_settings(settings: object) -> str:
    """Return a short hash that identifies JSON-like settings without exposing any passwords in them."""
    return sha256(
        json.dumps(settings, sort_keys=True, default=str).encode()
    ).hexdigest()[:16]


def _parse_json_object(text: str | None) -> dict:
    def reject_constant(constant: str) -> NoReturn:
        raise ValueError(f"{constant} is not JSON")

    try:
        document = json.loads(text or "", parse_constant=reject_constant)
    except (ValueError, RecursionError) as error:
        raise ConfigError("bad_json", str(error)) from error
    if not isinstance(document, dict):
        raise ConfigError("bad_json", "the configuration must be an object")
    return document
