"""Hand-computed test cases for the silver and gold tables, their views and data quality checks."""

from datetime import date

import pytest

from chartmill.plans import gold, quality, silver, streams
from chartmill.plans.views import VIEWS
from chartmill.session import create_literal_df
from tests.support import assert_same_rows, at, make_input_df, to_sorted_tuples

ANA = [{"id": "a", "name": "Ana"}]


def build_silver_albums(spark, *albums):
    defaults = {"name": "LP", "release_date_precision": "day", "artists": ANA}
    records = (
        defaults | {"id": str(index)} | album for index, album in enumerate(albums)
    )
    return silver.albums(make_input_df(spark, "bronze_albums", *records))


def test_artist_deduplication_keeps_latest_version_with_non_null_name(spark):
    names = ["First", " Second\xa0", None]
    versions = (
        {"id": "a", "name": name, "_extraction_timestamp": at(day)}
        for day, name in enumerate(names, start=1)
    )
    bronze_df = make_input_df(
        spark,
        "bronze_artists",
        *versions,
        {"id": "A", "name": ""},
        {"id": None, "name": "Nobody"},
    )
    assert to_sorted_tuples(silver.artists(bronze_df), "id", "name") == [
        ("A", ""),
        ("a", "Second"),
    ]


def test_track_deduplication_keeps_latest_from_either_source_without_merging_fields(
    spark,
):
    older = {"name": "x", "explicit": True, "_extraction_timestamp": at(1)}
    newer = {"name": "y", "duration_ms": 33_900}
    search_tracks_df = make_input_df(
        spark, "bronze_tracks", older | {"id": "1"}, newer | {"id": "2"}
    )
    album_tracks_df = make_input_df(
        spark, "bronze_album_tracks", newer | {"id": "1"}, older | {"id": "2"}
    )
    assert (
        to_sorted_tuples(
            silver.tracks(search_tracks_df, album_tracks_df),
            "name",
            "duration_min",
            "explicit",
        )
        == [("y", 0.57, None)] * 2
    )


def test_cumulative_streams_and_monthly_shares(spark):
    catalog_df = streams.track_catalog(
        silver.tracks(
            make_input_df(
                spark, "bronze_tracks", {"id": "t", "name": "Song", "artists": ANA}
            )
        ),
        silver.artists(
            make_input_df(spark, "bronze_artists", {"id": "a", "name": "Ana"})
        ),
    )
    streams_by_date = {
        date(2026, 1, 1): None,
        date(2026, 1, 8): 100,
        date(2026, 1, 15): 300,
        date(2026, 2, 5): 50,
    }
    matched_entries = (
        {"chart_date": day, "streams": count} for day, count in streams_by_date.items()
    )
    charts_df = make_input_df(
        spark,
        "chart_entries",
        *matched_entries,
        {"track_id": "unknown", "country": "BE", "streams": 0},
    )
    result_df = streams.track_streams(charts_df, catalog_df)
    assert_same_rows(
        result_df.select(
            "track_name", "artist_name", "cumulative_streams", "pct_monthly_streams"
        ),
        [
            ("Song", "Ana", None, None),
            ("Song", "Ana", 100, 25.0),
            ("Song", "Ana", 400, 75.0),
            ("Song", "Ana", 450, 100.0),
            ("Chart title", None, 0, None),
        ],
    )
    assert to_sorted_tuples(
        VIEWS["view_latest_week"].over(result_df), "country", "streams"
    ) == [("FR", 50)]


def test_artist_without_releases_has_zero_counts_and_null_metrics(spark):
    artists_df = silver.artists(
        make_input_df(spark, "bronze_artists", {"id": "a", "name": "Ana"})
    )
    activity_df = gold.top_artists(
        artists_df,
        silver.tracks(make_input_df(spark, "bronze_tracks")),
        build_silver_albums(spark),
    )
    assert to_sorted_tuples(VIEWS["view_artists"].over(activity_df)) == [
        ("a", "Ana", None, None, 0, None, 0, 0, *[None] * 4)
    ]


def test_album_trends_cover_2000_through_end_of_as_of_year(spark):
    release_dates = ["1999", "2000", "2000-02", "2000-02-09", "2010-12", "2011"]
    albums_df = build_silver_albums(
        spark, *({"release_date": release_date} for release_date in release_dates)
    )
    trends_df = gold.album_trends(albums_df, date(2010, 1, 1))
    assert to_sorted_tuples(
        trends_df,
        "year_month",
        "album_count",
        "cumulative_albums_in_year",
        "pct_of_year_by_type",
    ) == [
        ("2000-01", 1, 1, 33.33),
        ("2000-02", 2, 3, 66.67),
        ("2010-12", 1, 1, 100.0),
    ]


def test_release_cadence_requires_artist_and_two_day_precision_dates(spark):
    albums_df = build_silver_albums(
        spark,
        *(
            {"release_date": release_date}
            for release_date in ["2024-01-05", "2024-01-15", "2024-01-30"]
        ),
        {"release_date": "2020", "release_date_precision": "year"},
        {"release_date": "2024-01-05", "artists": [{"id": "once", "name": "Bo"}]},
        {"release_date": "2024-01-05", "artists": []},
    )
    cadence_columns = ["avg_days_between_releases", "artist_total_releases"]
    assert_same_rows(
        gold.release_patterns(albums_df).select(
            "primary_artist_id", "release_day_name", "pct_friday", *cadence_columns
        ),
        [
            ("a", "Friday", 100.0, 13.0, 3),
            ("a", "Monday", 0.0, 13.0, 3),
            ("a", "Tuesday", 0.0, 13.0, 3),
            ("once", "Friday", 100.0, None, 1),
            (None, "Friday", 100.0, None, None),
        ],
    )


def test_playlist_insights_use_lower_median_and_preserve_null_top_owner(spark):
    playlists = [("1", 1, "Ana"), ("2", 2, "Ana"), ("3", 9, None), ("4", 9, "Bo")]
    records = (
        {
            "id": playlist_id,
            "name": "Mix",
            "items": {"total": size},
            "owner": {"id": owner, "display_name": owner},
        }
        for playlist_id, size, owner in playlists
    )
    segments_df = gold.playlist_insights(
        silver.playlists(make_input_df(spark, "bronze_playlists", *records))
    )
    assert to_sorted_tuples(VIEWS["view_playlist_insights"].over(segments_df)) == [
        ("micro (< 10)", None, None, 4, 5.3, 9, 1, 2, 2, None, 100.0, "Privée", "Solo")
    ]


def test_each_quality_check_counts_violations(spark):
    df = create_literal_df(
        spark,
        [(value,) for value in [None, None, "ep", "ep", "ep", "", "album"]],
        "kind string",
    )
    tables = {"dirty": df, "empty": df.limit(0)}
    rules = [
        quality.QualityRule(table, "kind", check, ("album",))
        for table in tables
        for check in quality.CHECKS
    ]
    expected_failures = {"not_null": 2, "unique": 1, "accepted_values": 2}
    assert_same_rows(
        quality.quality_report(tables.get, rules),
        [
            ("dirty", "kind", check, count, False)
            for check, count in expected_failures.items()
        ]
        + [("empty", "kind", check, 0, True) for check in expected_failures],
    )
    assert (
        to_sorted_tuples(quality.check_not_null(df, ["kind"])) == [("kind", None)] * 2
    )
    assert to_sorted_tuples(quality.check_unique(df, "kind")) == [("ep", 3)]
    assert to_sorted_tuples(quality.check_accepted_values(df, "kind", ["album"])) == [
        ("", 1),
        ("ep", 3),
    ]
    with pytest.raises(ValueError):
        quality.QualityRule("dirty", "kind", "sorted")
