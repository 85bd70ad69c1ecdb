"""Generate small tables with the same schemas as the shared tables but far more edge cases.

All values are synthetic test data, including the deliberately malformed timestamps and CSV lines.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from caseflow.queries.invoices import MEASURES, WATCHED_ACTIVITIES
from tests.support import get_data_dir

HOT_KEY = "hot-case"
KEYS = [
    HOT_KEY,
    "",
    " ",
    "Ä",
    "ä",
    "📎",
    "￮",
    *(f"case-{number}" for number in range(233)),
]
ACTIVITIES = [
    *WATCHED_ACTIVITIES * 3,
    "open",
    "close",
    None,
    "",
    "ACT_QQRR_",
    "act_qqrr_ ",
    "a,b",
    "null",
    "é",
    "é",
]
EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "x" * 40_000,
]
TIMESTAMP_FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d %H:%M:%S",
    "%m/%d/%YT%H:%M:%S.%f",
    " %Y-%m-%d %H:%M:%S  ",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "  ",
    "n/a",
    "2023-02-30",
    "2023-04-01 24:00:00",
    "1677-12-31",
    "2023-4-1",
    "2023-04/01",
]
START_TIME = datetime(2022, 6, 1)

# In Europe/Berlin, DST transitions make the first timestamp nonexistent and the second ambiguous.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 3, 26, 2, 30, 0, 999_999),
    datetime(2022, 10, 30, 2, 30),
    None,
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all edge-case tables as Parquet, using the schemas of the shared tables."""
    rng = Random(11)
    events = _make_events(rng)
    tables = {
        "process_cases": _add_duplicates(rng, [_make_case(rng, key) for key in KEYS]),
        "process_events": _add_duplicates(rng, events) + [events[0]] * 150,
        "event_feed": _add_duplicates(
            rng, [_make_event_delivery(rng, delivery_id) for delivery_id in range(500)]
        ),
        "case_measures": _add_duplicates(
            rng, [_make_measures(rng, key) for key in [*KEYS[5:], "unknown"]]
        ),
        "agent_records": _add_duplicates(
            rng, [_make_record(rng, index) for index in range(300)]
        ),
        "source_lines": _make_source_lines(rng),
        "customer": [
            {"c_custkey": key, "c_mktsegment": rng.choice([None, "A"])}
            for key in range(30)
        ],
        "events": _add_duplicates(rng, [_make_web_event(rng) for _ in range(300)]),
        "orders": [_order(rng, key) for key in range(200)],
        "lineitem": _add_duplicates(rng, [_make_shipment(rng) for _ in range(600)]),
    }
    tables["case_feed"] = _add_duplicates(
        rng, _make_case_deliveries(rng, tables["process_cases"])
    )
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(
            f"{get_data_dir('sf0.001')}/{name}.parquet"
        ).remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.1 else value


def _random_timestamp(rng: Random, day: float, days: float) -> datetime | None:
    if rng.random() < 0.02:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    timestamp = START_TIME + timedelta(days=day + rng.random() * days)
    return (
        timestamp.replace(hour=0, minute=0, second=0, microsecond=0)
        if rng.random() < 0.3
        else timestamp
    )


def _random_amount(rng: Random) -> Decimal | None:
    return _maybe_null(rng, Decimal(rng.randint(-5_000, 90_000)) / 100)


def _make_payload(rng: Random) -> dict:
    int_fields = {
        name: _maybe_null(rng, rng.randint(-500, 999))
        for name in ("some_int", "some_small_int")
    }
    return {"activity": rng.choice(ACTIVITIES), **int_fields}


def _make_case(rng: Random, key: str | None) -> dict:
    return {
        "case_key": key,
        "purchasing_group": rng.choice(
            ["K01"] * 6 + ["K03"] * 4 + [None] * 3 + ["k01", "K01 ", "None"]
        ),
        "partner": _maybe_null(rng, f"P{rng.randrange(150)}"),
        "channel": rng.choice(["edi", "edi", "scan", "None", None, "a.b`c"]),
        "currency": "EUR",
        "some_ord1": _maybe_null(rng, float(rng.randrange(97))),
        "current_total": _maybe_null(rng, rng.randint(-500, 5000) / 10),
        "tax_total": _random_amount(rng),
        "item_count": rng.choice(
            ["3", "4.0", " 2 ", "007", "1.25", "+2.3", "-0.2", "1.3", None]
        ),
        "due_date": _maybe_null(
            rng,
            (START_TIME + timedelta(rng.randrange(90))).strftime(
                rng.choice(TIMESTAMP_FORMATS)
            ),
        ),
        "cost_code": rng.choice(["12", "1d", "nan", "2021", "", None]),
        "note": rng.choice(EDGE_CASE_STRINGS),
    }


def _make_events(rng: Random) -> list[dict]:
    events = []
    for event_id in range(2400):
        key_index = 0 if event_id % 3 == 0 else rng.randrange(len(KEYS) - 5)
        key = (
            KEYS[key_index]
            if event_id % 40 != 1
            else rng.choice([None, "new-1", "CASE-7", "case-7 "])
        )
        event_time = _random_timestamp(rng, day=key_index, days=9 if key_index else 300)
        extra_fields = {
            "summer_eur": _random_amount(rng),
            "winter_eur": None,
            "remark": rng.choice(EDGE_CASE_STRINGS[:-1]),
        }
        loaded_at = (event_time or START_TIME) + timedelta(
            hours=rng.choice([1, 1, 1, 24, 25, 2000])
        )
        row = {
            "event_id": event_id,
            "case_key": key,
            "event_time": event_time,
            "loaded_at": loaded_at,
        }
        events.append(row | extra_fields | _make_payload(rng))
    return events


def _make_delivery(rng: Random, delivery_id: int) -> dict:
    return {
        "delivery_id": delivery_id,
        "delivered_at": datetime(2023, 4, rng.randint(1, 3), rng.choice([0, 23])),
    }


def _make_event_delivery(rng: Random, delivery_id: int) -> dict:
    event_time = _random_timestamp(rng, day=100, days=200)
    has_valid_time = event_time is not None and rng.random() < 0.85
    event = {
        "event_id": _maybe_null(
            rng,
            rng.choice(
                [0, rng.randrange(2200, 2600)]
                if delivery_id < 80
                else [delivery_id * 7]
            ),
        ),
        "case_key": _maybe_null(
            rng, rng.choice([HOT_KEY, rng.choice(KEYS), rng.choice(["new-1", "lost"])])
        ),
        "event_time": (
            event_time.strftime(rng.choice(TIMESTAMP_FORMATS))
            if has_valid_time
            else rng.choice(INVALID_TIMESTAMPS)
        ),
    }
    return _make_delivery(rng, delivery_id) | event | _make_payload(rng)


def _make_case_deliveries(rng: Random, existing_cases: list[dict]) -> list[dict]:
    keys = [None, "CASE-7", *KEYS[:20], *(f"new-{i}" for i in range(12))]
    cases = [_make_case(rng, rng.choice(keys)) for _ in range(70)] + existing_cases[
        40:45
    ]
    cases.append(
        _make_case(rng, "new-labels")
        | {"channel": "fax", "purchasing_group": "K10", "item_count": "1d"}
    )
    return [
        _make_delivery(rng, delivery_id) | case
        for delivery_id, case in enumerate(cases)
    ]


def _make_measures(rng: Random, key: str) -> dict:
    measures = {name: round(rng.gauss(0, 1), 2) for name in MEASURES}
    measures |= {name: float(rng.randrange(2000) * 1500) for name in MEASURES[10:20]}
    measures |= {
        "m04": measures["m01"] + measures["m05"],
        "m25": measures["m03"] + 1e7,
        "m26": -measures["m02"],
        "m28": measures["m09"],
    }
    measures |= {
        "m30": sum(measures[name] for name in MEASURES[10:20]),
        "m31": measures["m31"] * 1e-7,
        "m33": 0.1,
        "m34": 0.0,
    }
    measures |= {
        "m06": _maybe_null(rng, measures["m06"]),
        "m10": _maybe_null(rng, measures["m10"]),
        "m36": None,
    }
    # The flag m27 is constant wherever m35 is non-null.
    measures |= {"m27": 1.0} if measures["m27"] > 0 else {"m27": 0.0, "m35": None}
    labels = {
        "complaints": max(0, round(1 + measures["m01"] + rng.gauss(0, 1))),
        "escalated": int(measures["m02"] + rng.gauss(0, 1.5) > 0),
        "audited": int(measures["m03"] > 0.5),
    }
    return (
        {"case_key": key}
        | measures
        | {name: _maybe_null(rng, label) for name, label in labels.items()}
    )


def _make_record(rng: Random, index: int) -> dict:
    agent_id = _maybe_null(rng, 1 if index % 3 == 0 else rng.randrange(70))
    key = f"{rng.choice(KEYS[3:7])}{index}"
    return {
        "record_key": key,
        "agent_id": agent_id,
        "event_time": _random_timestamp(rng, 0, 20),
    } | _make_payload(rng)


def _make_source_lines(rng: Random) -> list[dict]:
    field_overrides = [
        (0, ""),
        (0, "1" * 19),
        (1, "1."),
        (1, ""),
        (4, '""'),
        (8, " 1"),
        (9, "9" * 18),
        (16, "+1"),
    ]
    field_overrides += [
        (6, text)
        for text in ('a"b', '"a"b', '"open', '"a,""b"""', "", "Z", "ÄÖ📎" * 30)
    ]
    field_overrides += [(6, '"' + 'a""' * 9000 + '"'), (57, "1,2"), (57, "")]

    def make_csv_line(row_id: int) -> str:
        fields = [f"{rng.randrange(100_000):05d}" for _ in range(58)]
        text = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyz-", k=rng.choice([40, 40, 70]))
        )
        fields[:7] = [
            str(row_id),
            f"{1.68e9 + row_id:.3f}",
            "1.5",
            "x",
            f"key-{rng.random()}",
            "tail",
            text,
        ]
        fields[41] = "9" * 45
        if row_id < len(field_overrides):
            position, value = field_overrides[row_id]
            fields[position] = value
        return ",".join(fields)

    rows = []
    for file_name, n_rows in {
        "big.csv": 250,
        "a b/ü=%.csv": 40,
        "header_only.csv": 0,
    }.items():
        data_lines = [make_csv_line(row_id) for row_id in range(n_rows)]
        lines = [
            make_csv_line(999),
            *data_lines,
            *data_lines[-5:],
            *(["", " ", "1,2,3"] if data_lines else []),
        ]
        rows += [
            {"file_name": file_name, "line_no": 2 * index + 3, "line_text": text}
            for index, text in enumerate(lines)
        ]
    return rows


def _make_web_event(rng: Random) -> dict:
    return {
        "event_id": rng.randrange(200),
        "user_id": _maybe_null(rng, rng.choice([0, rng.randrange(35)])),
        "ts": _random_timestamp(rng, 0, 5),
        "event_type": rng.choice(["purchase", "signup", "Purchase", "view", None]),
    }


def _order(rng: Random, key: int) -> dict:
    price = rng.choice(
        [rng.randrange(10**6) / 100] * 9 + [None, float("nan"), float("inf")]
    )
    categorical_fields = {
        "o_orderpriority": rng.choice(["1", "2", "3"]),
        "o_orderstatus": rng.choice(["F", "O", None]),
    }
    return {"o_orderkey": key, "o_totalprice": price} | categorical_fields


def _make_shipment(rng: Random) -> dict:
    return_flag = rng.choice(["R", "A", "N", "r", None])
    return {
        "l_orderkey": rng.randrange(210),
        "l_shipdate": _random_timestamp(rng, 0, 50),
        "l_returnflag": return_flag,
    }
