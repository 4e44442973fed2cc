import json
import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, lit, struct

from chartmill.functions import arrays, dates, json_text, labels, numbers, text
from chartmill.session import create_literal_df


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function to each input value and returns the results in order."""

    def run(column_fn, values, data_type="string"):
        df = create_literal_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    return run


def check(evaluate, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(column_fn, cases, data_type), strict=True)) == cases


def test_clean_text_trims_only_leading_and_trailing_unicode_whitespace(evaluate):
    cases = {"\t\xa0 a  b　\n": "a  b", " ": "", "​a": "​a", "": "", None: None}
    check(evaluate, text.clean_text, cases)


def test_uri_id(evaluate):
    check(evaluate, text.uri_id, {"a:b:c": "c", "abc": "abc", "a:": "", "": ""})


def test_lenient_int(evaluate):
    valid = {"1,234,567": 1234567, " -1\xa0": -1, "+07": 7, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(
        ["1.5", "1e3", "12 400", "n/a", "", "-", "\x011", "٣", str(2**63), None]
    )
    check(evaluate, text.lenient_int, valid | invalid)


def test_parse_partial_date(evaluate):
    valid = {
        "1997": date(1997, 1, 1),
        "1997-03": date(1997, 3, 1),
        "1997-3-9": date(1997, 3, 9),
    }
    invalid = [
        "97",
        "1997-3",
        "2023-02-30",
        "0000",
        "0000-01-01",
        "2024-01-05 x",
        " 2024",
        "2024\n",
        "",
        None,
    ]
    check(evaluate, dates.parse_partial_date, valid | dict.fromkeys(invalid))


DATE_PADDING_CASES = {
    "97": "97-01-01",
    "1996-3": "1996-3-01",
    "2021-13": "2021-13-01",
    'x"-1': 'x"-1-01',
    "-1": "-1-01",
} | {
    unchanged: unchanged
    for unchanged in ["1996-03-09", "", "1996-", "1996 ", "x", "1996\n", None]
}


def test_pad_partial_date_is_idempotent(evaluate):
    check(evaluate, dates.pad_partial_date, DATE_PADDING_CASES)
    check(
        evaluate,
        lambda value: dates.pad_partial_date(dates.pad_partial_date(value)),
        DATE_PADDING_CASES,
    )


def test_dates_in_json_text_are_padded_at_any_depth_but_not_inside_strings(evaluate):
    def make_record(value):
        embedded_json = '{"release_date":"1990"}'
        return {
            "release_date": value,
            "deep": [{"release_date": value}],
            "name": embedded_json,
            "old_release_date": "1990",
        }

    json_strings = [
        json.dumps(make_record(value), separators=(",", ":"))
        for value in DATE_PADDING_CASES
    ]
    padded = evaluate(
        lambda value: json_text.pad_dates_in_text(value, "release_date"), json_strings
    )
    assert list(map(json.loads, padded)) == list(
        map(make_record, DATE_PADDING_CASES.values())
    )


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        datetime(2026, 4, 27, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    check(evaluate, dates.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp")


def test_calendar_fields(evaluate):
    def build_calendar_fields(date_col):
        year_diff = dates.calendar_years_between(lit(date(2023, 12, 31)), date_col)
        return struct(
            *dates.date_part_columns(date_col, "x"),
            dates.year_month(date_col),
            year_diff,
        )

    assert evaluate(build_calendar_fields, [date(2024, 4, 5)], "date") == [
        (2024, 2, 4, "April", 6, "Friday", "2024-04", 1)
    ]


def test_rounded_ratios_equal_exact_fractions(evaluate):
    rng = random.Random(0)
    pairs = [(1, 16_000), (-1, 16_000), (1, -16_000), (5 * 10**14, 8 * 10**18)]
    pairs += [(2**63 - 1, 2**63 - 1), (-(2**63), 2**62)]
    for limit in [10**exponent for exponent in range(1, 19)] * 30:
        pairs.append((rng.randint(-limit, limit), rng.randint(1, limit)))

    def compute_expected_percent(numerator, denominator):
        ratio = Fraction(100 * numerator, denominator)
        return (
            math.copysign(math.floor(abs(ratio) * 10**4 + Fraction(1, 2)), ratio)
            / 10**4
        )

    percentages = evaluate(
        lambda pair: numbers.percent(pair[0], pair[1], 4), pairs, "array<bigint>"
    )
    assert percentages == [compute_expected_percent(*pair) for pair in pairs]


def test_ratios_round_half_away_from_zero_and_return_null_for_zero_denominator(
    evaluate,
):
    ms_to_minutes = {33_900: 0.57, 60_300: 1.01, -33_900: -0.57, 0: 0.0, None: None}
    check(
        evaluate, lambda ms: numbers.round_ratio(ms, 60_000, 2), ms_to_minutes, "bigint"
    )
    check(
        evaluate,
        lambda total: numbers.percent(lit(1), total, 1),
        {0: None, None: None, 3: 33.3},
        "bigint",
    )
    check(
        evaluate,
        lambda total: numbers.percent(lit(1), total),
        {0: None, 8: 12.5},
        "bigint",
    )


def test_image_url_selection_and_count(evaluate):
    def summarize_images(images):
        return struct(
            arrays.largest_image_url(images),
            arrays.first_element_field(images, "url"),
            arrays.element_count(images),
        )

    image_arrays = [
        [("a", 64), ("b", 640), ("c", None)],
        [("a", None), ("b", None), (None, None)],
        [],
        None,
    ]
    expected = [("b", "a", 3), ("b", "a", 3), (None, None, 0), (None, None, 0)]
    assert (
        evaluate(
            summarize_images, image_arrays, "array<struct<url: string, height: bigint>>"
        )
        == expected
    )


def test_bucket_boundaries(evaluate):
    size_labels = evaluate(
        lambda _: expr(labels.size_bucket("value")),
        [9, 10, 49, 50, 199, 200, 999, 1000],
        "bigint",
    )
    assert [
        label.split()[0] for label in size_labels
    ] == "micro small small medium medium large large mega".split()
    tiers = {
        1: "#1",
        3: "Top 3",
        4: "Top 10",
        10: "Top 10",
        11: "Top 50",
        50: "Top 50",
        51: "Top 200",
        None: "Top 200",
    }
    check(evaluate, lambda _: expr(labels.rank_bucket("value")), tiers, "bigint")


def test_parse_object_members_requires_single_valid_json_object(evaluate):
    # Synthetic JSON, intentionally malformed.
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += ["[{}]", "null", ""]
    cases = dict.fromkeys(invalid) | {
        ' {"a": 1, "a": [ 2 ]}\n': "[2]",
        '{"a": "x"}': "x",
    }
    check(
        evaluate,
        lambda value: json_text.member(json_text.parse_object_members(value), "a")[
            "value"
        ],
        cases,
    )


def test_only_non_empty_json_objects_are_records(evaluate):
    json_array = json.dumps(
        [{"id": None}, None, {}, 1, [], '{"id":1}', {"name": '{"x'}],
        separators=(",", ":"),
    )
    assert evaluate(json_text.filled_objects, [json_array]) == [
        ['{"id":null}', *[None] * 5, r'{"name":"{\"x"}']
    ]


def test_json_text_preserves_nulls_microseconds_and_non_ascii_text(evaluate):
    record = {
        "name": "ça — 🎵",
        "gap": None,
        "day": date(2024, 4, 13),
        "at": datetime(2025, 6, 15, 1, 2, 3, 4, UTC),
    }
    serialized = evaluate(
        json_text.to_json_text,
        [record],
        "struct<name: string, gap: int, day: date, at: timestamp>",
    )
    assert serialized == [
        '{"name":"ça — 🎵","gap":null,"day":"2024-04-13","at":"2025-06-15T01:02:03.000004+00:00"}'
    ]
