"""Data quality rules. A check returns its violations and passes when there are none."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    inline,
    isnull,
    when,
)

from chartmill.functions.labels import SIZE_BUCKETS
from chartmill.operators.cleaning import require_fields, union_sources
from chartmill.session import create_literal_df

# The album types documented by the catalog API.
ALBUM_TYPES = ("album", "single", "compilation")
CHECKS = ("not_null", "unique", "accepted_values")


@dataclass(frozen=True)
class QualityRule:
    """A check on one column. Nulls violate only 'not_null'; values are compared exactly."""

    table: str
    column: str
    check: str
    accepted: tuple[str, ...] = ()

    def __post_init__(self):
        if self.check not in CHECKS:
            raise ValueError(
                f"unknown check {self.check!r}; choose from {', '.join(CHECKS)}"
            )


def _build_key_rules(table: str, key: str, *required: str) -> list[QualityRule]:
    return [
        QualityRule(table, key, "unique"),
        *(QualityRule(table, column, "not_null") for column in (key, *required)),
    ]


# The 25 rules that every refresh is checked against.
RULES = (
    *_build_key_rules(
        "silver_artists", "id", "name", "extraction_date", "extraction_timestamp"
    ),
    *_build_key_rules("silver_albums", "id", "name", "extraction_date"),
    QualityRule("silver_albums", "album_type", "accepted_values", ALBUM_TYPES),
    *_build_key_rules("silver_tracks", "id", "name", "extraction_date"),
    *_build_key_rules("silver_playlists", "id", "name", "extraction_date"),
    *_build_key_rules(
        "gold_top_artists", "artist_id", "artist_name", "total_tracks", "total_albums"
    ),
    QualityRule("gold_playlist_insights", "size_bucket", "not_null"),
    QualityRule(
        "gold_playlist_insights", "size_bucket", "accepted_values", tuple(SIZE_BUCKETS)
    ),
)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the violating column in ``column_name``."""
    rows_with_nulls = df.where(" OR ".join(f"`{column}` IS NULL" for column in columns))
    null_columns = array_compact(
        array(*(when(isnull(column), column) for column in columns))
    )
    return rows_with_nulls.select(explode(null_columns).alias("column_name"), "*")


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return (
        require_fields(df, [column])
        .groupBy(column)
        .agg(expr("count(*) AS occurrences"))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their ``occurrences``."""
    return _count_occurrences(df, column).where("occurrences > 1")


def check_accepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return values not in ``accepted`` with their ``occurrences``."""
    return _count_occurrences(df.where(~col(column).isin(*accepted)), column)


def _violation_candidate(rule_no: int, rule: QualityRule) -> Column:
    """Return a struct of the rule number and column value, or null if the row cannot violate the rule."""
    value = col(rule.column)
    if rule.check == "accepted_values":
        may_violate = value.isNotNull() & ~value.isin(*rule.accepted)
    else:
        may_violate = value.isNull() if rule.check == "not_null" else value.isNotNull()
    return when(
        may_violate,
        expr(f"struct({rule_no} AS rule_no, string(`{rule.column}`) AS value)"),
    )


def quality_report(
    read_table: Callable[[str], DataFrame], rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return one row per rule, with ``failures`` counting null rows, duplicate values or unaccepted values.

    ``read_table`` loads a table by name. Each table is scanned once, and all rules share one aggregation.
    """

    def select_candidates(table: str) -> DataFrame:
        values = [
            _violation_candidate(rule_no, rule)
            for rule_no, rule in enumerate(rules)
            if rule.table == table
        ]
        return (
            read_table(table)
            .select(inline(array(*values)))
            .where("rule_no IS NOT NULL")
        )

    candidates = union_sources(
        map(select_candidates, dict.fromkeys(rule.table for rule in rules))
    )
    counts = (
        candidates.groupBy("rule_no", "value")
        .count()
        .groupBy("rule_no")
        .agg(
            expr("sum(count) AS not_null"),
            expr("count_if(count > 1) AS unique"),
            expr("count(*) AS accepted_values"),
        )
    )
    rules_df = create_literal_df(
        candidates.sparkSession,
        [
            (rule_no, rule.table, rule.column, rule.check)
            for rule_no, rule in enumerate(rules)
        ],
        "rule_no int, table_name string, column_name string, check_name string",
    )
    when_clauses = " ".join(f"WHEN '{check}' THEN `{check}`" for check in CHECKS)
    return rules_df.join(counts, "rule_no", "left").selectExpr(
        "table_name",
        "column_name",
        "check_name",
        f"coalesce(CASE check_name {when_clauses} END, 0) AS failures",
        "failures = 0 AS passed",
    )
