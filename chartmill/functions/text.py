"""Column expressions for cleaning free text and parsing numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace, substring_index, when

# The characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"


def clean_text(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends. Spark's ``trim`` does not remove tabs or non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def uri_id(uri: Column | str) -> Column:
    """Extract the ID after the last colon of a URI, or return the whole string if it has no colon."""
    return substring_index(uri, ":", -1)


def lenient_int(text: Column | str) -> Column:
    """Parse a bigint, allowing surrounding whitespace and comma separators. Invalid input returns null."""
    digits = clean_text(replace(text, lit(",")))
    return when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("bigint"))
