"""Column expressions that split CSV text into records and cells.

Spark's CSV source maps columns by position across all files, so it silently misreads a file with a
different column order. These expressions allow each file's columns to be resolved from its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    substr,
    transform,
    when,
)

# A quote is special only at the start of a cell. An escaped quote ("") matches as two adjacent quoted segments.
# These patterns never backtrack, so matching takes linear time even with an unterminated quote.
_QUOTED = r'(?>"[^"]*"?)++'
_RECORD = rf'(?>(?<![^,\n]){_QUOTED}|[^"\r\n]+|"|\r(?!\n))++'
_CELL_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*)"
_BYTE_ORDER_MARK_OR_COMMENT = r"(?md)\A﻿(?:#.*\n?)?|^#.*\n?"


def split_records(content: Column) -> Column:
    """Split CSV text into records, dropping the byte-order mark, '#' comment lines and empty lines."""
    needs_cleaning = content.startswith("﻿") | content.contains("#")
    text = when(
        needs_cleaning, regexp_replace(content, _BYTE_ORDER_MARK_OR_COMMENT, "")
    ).otherwise(content)
    return regexp_extract_all(text, lit(_RECORD), 0)


def _unquote(cell: Column) -> Column:
    inner_text = substr(cell, lit(2), length(cell) - 2)
    return (
        when(~cell.startswith('"'), cell)
        .when(cell.endswith('"'), replace(inner_text, lit('""'), lit('"')))
        .otherwise(regexp_replace(cell, r'\A"|"("?)', "$1"))
    )


def split_cells(record: Column | str) -> Column:
    """Split a CSV record into unquoted cells."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(_CELL_AFTER_COMMA), 1),
        _unquote,
    )


def column_index(header: Column | str, name: Column) -> Column:
    """Return the zero-based index of the last header cell equal to ``name``, or null if there is none."""
    position_from_end = nullif(array_position(reverse(header), name), lit(0))
    return (array_size(header) - position_from_end).cast("int")
