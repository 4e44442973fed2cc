"""Column expressions for partial release dates and calendar labels, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofweek,
    expr,
    lit,
    month,
    pmod,
    quarter,
    substring,
    to_date,
    unix_micros,
    when,
    year,
)

from chartmill.functions.numbers import integer_divide

_MICROS_PER_DAY = 86_400_000_000


def date_literal(day: date) -> Column:
    """Build a date literal. ``F.lit`` rejects years before 1000, which can appear in chart file names."""
    return expr(f"DATE '{day.isoformat()}'")


def parse_partial_date(text: Column) -> Column:
    """Parse 'YYYY', 'YYYY-MM' or 'YYYY-M-D' as a date, defaulting a missing month or day to 1.

    Returns null for other formats, year 0000 and invalid dates.
    """
    is_well_formed = text.rlike(
        r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}|-[0-9]{1,2}-[0-9]{1,2})?\z"
    )
    return when(is_well_formed, text.try_cast("date"))


def pad_partial_date(text: Column) -> Column:
    """Pad a year with '-01-01' and a year-month with '-01'. The resulting string is not validated."""
    return (
        when(text.rlike(r"\A[0-9]+\z"), concat(text, lit("-01-01")))
        .when(text.rlike(r"\A[^-]*-[0-9]+\z"), concat(text, lit("-01")))
        .otherwise(text)
    )


def year_month(day: Column | str) -> Column:
    """Format a date as 'YYYY-MM'."""
    return substring(to_date(day).cast("string"), 1, 7)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    epoch_days = integer_divide(
        micros - pmod(micros, lit(_MICROS_PER_DAY)), _MICROS_PER_DAY
    )
    return date_from_unix_date(epoch_days.cast("int"))


def date_part_columns(day: Column | str, prefix: str) -> list[Column]:
    """Return year, quarter, month and day-of-week (1 is Sunday) columns, plus English month and day names."""
    return [
        year(day).cast("bigint").alias(f"{prefix}_year"),
        quarter(day).cast("bigint").alias(f"{prefix}_quarter"),
        month(day).cast("bigint").alias(f"{prefix}_month"),
        date_format(day, "MMMM").alias(f"{prefix}_month_name"),
        dayofweek(day).cast("bigint").alias(f"{prefix}_dow"),
        date_format(day, "EEEE").alias(f"{prefix}_day_name"),
    ]


def calendar_years_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the year boundaries between two dates, so 31 December to 1 January is 1."""
    return (year(end_date) - year(start_date)).cast("bigint")
