"""Derive encoded activity labels from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collate,
    concat,
    floor,
    length,
    lit,
    lower,
    sort_array,
    split,
    substr,
    when,
)

# The two slices of the sorted characters that form a label, as (start, end) offsets from the midpoint.
_RUN_LENGTHS_AFTER_SYMBOL = ((25, 28), (15, 20))
_RUN_LENGTHS_AFTER_LETTER = ((5, 9), (27, 31))


def activity_label(text: Column) -> Column:
    """Encode text as ``act_<a>_<b>``, using two slices of its sorted, lowercased code points.

    Similar texts share a label, so random text yields a few common and many rare activities. The slice
    offsets depend on whether the character one sixth of the way into the text sorts before the letter ``a``.
    """
    midpoint = floor(length(text) / 2).cast("int")
    third_length = floor(length(text) / 3).cast("int")
    # The UNICODE collation makes lowercasing independent of the JVM locale.
    lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    sorted_chars = array_join(sort_array(split(lowercased, "")), "")
    is_symbol = substr(text, midpoint - third_length + 1, lit(1)) < "a"

    def extract_slice(
        symbol_range: tuple[int, int], letter_range: tuple[int, int]
    ) -> Column:
        start, end = (
            when(is_symbol, a).otherwise(b)
            for a, b in zip(symbol_range, letter_range, strict=True)
        )
        return substr(sorted_chars, midpoint + start + 1, end - start)

    first, second = map(
        extract_slice, _RUN_LENGTHS_AFTER_SYMBOL, _RUN_LENGTHS_AFTER_LETTER
    )
    return concat(lit("act_"), first, lit("_"), second)
