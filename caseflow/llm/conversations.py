"""Detect faults in chat transcripts and repair their structure with minimum-cost edits.

Spark orders the turns, flags faults, and encodes each turn as one character; only these codes are passed to the
shortest-path (auction) solver. Each conversation is split into *parts* of bounded size. The parts of a multi-part
conversation are condensed into single steps, level by level, until one solver run covers it. The path's states at the
part boundaries are then propagated back down, and each part is repaired independently. The result is the same as
solving the whole conversation at once.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    get,
    greatest,
    length,
    lit,
    posexplode,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    try_sum,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from caseflow.llm.auction import Arc, Step, find_shortest_path, condense_steps
from caseflow.llm.kernels import map_texts
from caseflow.llm.turn_lattice import (
    END,
    NOBODY,
    OTHER_ROLE,
    ROLES,
    UNUSABLE,
    EditCosts,
    plan_edits,
)
from caseflow.operators.ordering import OrderedGroups
from caseflow.operators.skew import null_safe_join
from caseflow.runtime import materialize

FAULTS = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_PART_KEY = ["conv_id", "part"]
_STEP_SCHEMA = "array<array<struct<head int, cost bigint, label string>>>"
_PLAN_SCHEMA = "struct<cost bigint, audit string, turns array<struct<edit string, row int, role string>>>"


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations.

    Attributes:
        parts: One row per ``conv_id`` and zero-based ``part``, with ``n_parts``, that part's contribution to the
            ``report``, and its repaired ``turns``.
    """

    parts: DataFrame

    def turns(self) -> DataFrame:
        """Return one row per repaired, zero-based ``turn``: ``role``, ``text``, ``edit`` and ``source_turn`` if any."""
        parts = OrderedGroups(
            materialize(self.parts.select(*_PART_KEY, "turns")), ["conv_id"], ["part"]
        )
        with_offsets = parts.with_columns(
            {"first": parts.running_total(size("turns")) - size("turns")}
        )
        exploded = with_offsets.select(
            "conv_id", "first", posexplode("turns").alias("offset", "repaired")
        )
        return exploded.select(
            "conv_id", (col("first") + col("offset")).alias("turn"), "repaired.*"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation summarizing its faults and repairs.

        Reports the ``gaps`` in turn numbers, the row count per fault, the ``illegal`` role transitions, the ``cost``
        of the edits, their initials as ``audit``, and the ``repaired_sha256`` of the ``role:text`` lines. SHA-256
        must be computed sequentially, so multi-part conversations are hashed incrementally, a few parts at a time.
        """
        lines = transform(
            "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
        )
        parts = self.parts.select(
            *_PART_KEY,
            "n_parts",
            *_COUNT_COLUMNS,
            "audit",
            array_join(lines, "\n").alias("text"),
        )
        digest = sha2("text", 256).alias("repaired_sha256")
        single_part = parts.where(col("n_parts") == 1).select(
            "conv_id", *_COUNT_COLUMNS, "audit", digest
        )
        schema = single_part.schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for conv_id, group in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("conv_id"),
            ):
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": conv_id, **_merge_part_reports(group)}], arrow_schema
                )

        multi_part = (
            parts.where(col("n_parts") > 1)
            .repartition("conv_id")
            .sortWithinPartitions(_PART_KEY)
        )
        return single_part.union(map_texts(multi_part, merge_parts, schema))


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = 256
) -> RepairResult:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    A row's fault is the first that applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an
    earlier row) or *truncated* (doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted.
    Other rows are kept, relabelled as user or assistant, deleted, or preceded by an empty turn. Roles are identified
    by their first letter. Ties between equal-cost repairs are broken by the ASCII order of their edit initials.

    Rows are ordered by turn (nulls first), role and text, so a repeated row counts as a duplicate. A null role or
    text is treated as empty, and all rows with a null id form one conversation. Texts are never truncated. Empty input
    gives empty output. ``part_rows`` limits how many turns a task holds at a time and does not affect the result.
    """
    if part_rows < 2:
        raise ValueError("a part must have room for two rows")
    steps = costs.steps()
    parts = materialize(_group_into_parts(_flag_faults(turns), part_rows))
    with_states = _whole(parts.where(col("n_parts") == 1))
    multi_part = parts.where(col("n_parts") > 1)
    if max_parts := multi_part.agg(F.max("n_parts")).first()[0]:
        step = _make_row_udf(
            lambda shapes: condense_steps([steps[shape] for shape in shapes]),
            _STEP_SCHEMA,
        )("shapes")
        boundary_states = _find_boundary_states(
            multi_part.select(*_PART_KEY, step.alias("step")), max_parts, part_rows
        )
        with_states = with_states.unionByName(
            null_safe_join(multi_part, boundary_states, _PART_KEY)
        )

    def apply_edit(turn: Column) -> Column:
        source = get("rows", turn["row"])
        return struct(
            coalesce(turn["role"], source["role"]).alias("role"),
            coalesce(source["text"], lit("")).alias("text"),
            turn["edit"].alias("edit"),
            source["turn"].alias("source_turn"),
        )

    planned = with_states.withColumn(
        "plan", _make_plan_udf(steps)("shapes", "before", "after")
    )
    repaired = transform("plan.turns", apply_edit).alias("turns")
    return RepairResult(
        planned.select(
            *_PART_KEY,
            "n_parts",
            *_COUNT_COLUMNS[:-1],
            "plan.cost",
            "plan.audit",
            repaired,
        )
    )


def _flag_faults(turns: DataFrame) -> DataFrame:
    """Add each row's zero-based ``position``, ``fault``, previous turn and role, and its conversation's ``n_rows``."""
    rows = turns.select(
        "conv_id",
        col("turn").cast("long"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    ordered = OrderedGroups(rows, ["conv_id"], ["turn", "role", "text"])
    lag_columns = {
        f"previous_{name}": ordered.previous(name) for name in ("turn", "role")
    }
    with_positions = ordered.with_columns(
        {"position": ordered.position() - 1, "n_rows": ordered.size(), **lag_columns}
    )
    dedup_key = ["conv_id", "role", "text"]
    if ordered.is_sliced:
        duplicate_groups = OrderedGroups(
            materialize(with_positions), dedup_key, ["position"]
        )
        ranked = duplicate_groups.with_columns({"copy": duplicate_groups.position()})
    else:
        ranked = with_positions.withColumn(
            "copy", row_number().over(Window.partitionBy(dedup_key).orderBy("position"))
        )
    trimmed = rtrim("text", lit(_WHITE_SPACE))
    last_byte = substring(trimmed.cast("binary"), -1, 1)
    fault = (
        when(length("last_byte") == 0, "blank")
        .when(col("copy") > 1, "duplicate")
        .when(~col("last_byte").isin(*map(str.encode, _SENTENCE_ENDS)), "truncated")
    )
    return ranked.withColumn("last_byte", last_byte).withColumn("fault", fault)


def _group_into_parts(flagged_turns: DataFrame, part_rows: int) -> DataFrame:
    """Return one row per part with its ordered ``rows``, their one-character codes (``shapes``) and fault counts."""
    initial = substring("role", 1, 1)
    fault = col("fault")
    role_code = when(
        initial.isin(*(role[0] for role in ROLES.values())), initial
    ).otherwise(OTHER_ROLE)
    shape = (
        when(fault.isNull(), role_code)
        .when(fault == "truncated", upper(role_code))
        .otherwise(UNUSABLE)
    )
    row = struct("position", "turn", "role", "text", shape.alias("shape"))
    missing_turns = greatest(try_subtract("turn", "previous_turn") - 1, lit(0))
    part = floor(col("position") / part_rows)
    n_parts = ceil(col("n_rows") / part_rows)
    parts = flagged_turns.groupBy(
        "conv_id", part.alias("part"), n_parts.alias("n_parts")
    ).agg(
        sort_array(collect_list(row)).alias("rows"),
        try_sum(missing_turns).alias("gaps"),
        *(count_if(fault == name).alias(name) for name in FAULTS),
        count_if(
            ~concat(substring("previous_role", 1, 1), initial).isin(
                *_VALID_ROLE_TRANSITIONS
            )
        ).alias("illegal"),
    )
    end_marker = when(col("part") == col("n_parts") - 1, END)
    return parts.withColumn("shapes", concat_ws("", "rows.shape", end_marker))


def _find_boundary_states(parts: DataFrame, max_parts: int, fan_in: int) -> DataFrame:
    """Return the shortest path's states ``before`` and ``after`` each part, given each part's condensed ``step``."""

    def find_state_pairs(
        steps: list, start_state: int, end_state: int
    ) -> list[tuple[int, int]]:
        states = [
            arc.head
            for arc in find_shortest_path(_parse_steps(steps), start_state, end_state)
        ]
        return list(zip([start_state, *states[:-1]], states, strict=True))

    sorted_steps = sort_array(collect_list(struct("part", "step")))["step"].alias(
        "steps"
    )
    groups = materialize(
        parts.groupBy("conv_id", floor(col("part") / fan_in).alias("part")).agg(
            sorted_steps
        )
    )
    if max_parts <= fan_in:
        with_states = _whole(groups)
    else:
        step = _make_row_udf(
            lambda steps: condense_steps(_parse_steps(steps)), _STEP_SCHEMA
        )("steps").alias("step")
        group_states = _find_boundary_states(
            groups.select(*_PART_KEY, step), math.ceil(max_parts / fan_in), fan_in
        )
        with_states = null_safe_join(groups, group_states, _PART_KEY)
    states = _make_row_udf(find_state_pairs, "array<struct<before int, after int>>")(
        "steps", "before", "after"
    )
    exploded = with_states.select(
        *_PART_KEY, posexplode(states).alias("member", "states")
    )
    return materialize(
        exploded.select(
            "conv_id", (col("part") * fan_in + col("member")).alias("part"), "states.*"
        )
    )


def _whole(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"before": lit(NOBODY), "after": lit(NOBODY)})


def _parse_steps(steps: list[list[list[dict]]]) -> list[Step]:
    return [[[Arc(**arc) for arc in arcs] for arcs in step] for step in steps]


def _make_row_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), arrow_type
        )

    return arrow_udf(apply, return_type)


def _make_plan_udf(steps: dict[str, Step]) -> Callable[..., Column]:
    """Build a UDF that plans each part's edits. Most shapes repeat, so each distinct input is solved once per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA))

    def apply(*columns: pa.Array) -> pa.Array:
        index_by_args = {}
        indices = [
            index_by_args.setdefault(args, len(index_by_args))
            for args in zip(*(column.to_pylist() for column in columns))
        ]
        return pa.array(
            [plan_edits(steps, *args) for args in index_by_args], arrow_type
        ).take(pa.array(indices, pa.int32()))

    return arrow_udf(apply, _PLAN_SCHEMA)


def _merge_part_reports(parts: Iterator[dict]) -> dict:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        counts.update({name: part[name] or 0 for name in _COUNT_COLUMNS})
        audits.append(part["audit"])
        if part["text"]:
            digest.update((separator + part["text"]).encode())
            separator = "\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
