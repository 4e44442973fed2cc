"""Column expressions shared by the operators. A span has a ``start`` and an exclusive ``end`` in code points."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    substring,
    transform,
    when,
)

_UTF32_BOM = b"\x00\x00\xfe\xff"


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex[:16]}"


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Spark skips subexpression elimination in array functions."""
    return transform(array(value), lambda x: fn(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(numbers: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(numbers) + 1))), numbers, scan_step
        )

    return let(values, scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in the text, merging overlapping or adjacent spans. Spans must be sorted by start."""

    def join_gaps(utf32_text: Column, max_ends: Column) -> Column:
        def extract_gap(end: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            gap_bytes = concat(
                lit(_UTF32_BOM), substring(utf32_text, 4 * start + 1, 4 * (end - start))
            )
            return when(
                (i == 0) | (i == size(spans)) | (end > start),
                decode(gap_bytes, "UTF-32"),
            )

        return array_join(
            transform(array_append(spans["start"], length(text)), extract_gap),
            replacement,
        )

    # UTF-32 is fixed-width, so indexing needs no scan from the start and long texts with many spans stay cheap.
    replaced = let(
        encode(text, "UTF-32"),
        lambda utf32_text: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: join_gaps(utf32_text, max_ends),
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
