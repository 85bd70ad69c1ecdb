"""Column expressions over array values that run in near-linear time in the length of the text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers: element ``i`` combines the first ``i`` values.

    The stride doubles at each step, because appending to an accumulator would copy it for every element.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    def scan(shifted: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(shifted)).cast("int")), shifted, scan_step
        )

    return let(concat(array(lit(0)), values).cast("array<int>"), scan)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans of a text. Overlapping spans are merged and use the replacement of the first one.

    ``spans`` are structs sorted by ``start``, with an exclusive ``end``. Both are zero-based code point offsets.
    """

    def rewrite(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["reach"]

        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(substring(max_ends[i], span["start"]), replacement(span)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            substring(element_at(max_ends, -1), size(characters)),
        )

    max_ends = prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    prepared = struct(split(text, "").alias("characters"), max_ends.alias("reach"))
    return when(size(spans) > 0, let(prepared, rewrite)).otherwise(text)
