"""Test reports against hand-calculated results for a small catalog and chart dataset."""

from datetime import date

import pytest

from chartmill.queries import (
    analysis,
    chart_loading,
    dashboard,
    gold,
    harvest,
    quality,
    silver,
)
from chartmill.schemas import TABLE_SCHEMAS
from chartmill.session import run_in_parallel
from tests.support import add_snapshot_file, assert_same_rows, at, to_sorted_tuples

W1, W2, W3, W4 = (date(2026, 1, day) for day in (1, 8, 15, 22))
HARVESTED, MONTH = date(2026, 1, 5), "2026-01"
ANA = {"id": "a", "name": "Ana"}
BO = {"id": "b", "name": "Bo, Jr"}
GHOST = {"id": "ghost"}


def make_extraction_metadata(day):
    return {"_extraction_timestamp": at(day), "_extraction_date": at(day).date()}


def line(country, chart_date, track_id, rank, streams, **columns):
    return {
        "country": country,
        "chart_date": chart_date,
        "track_id": track_id,
        "rank": rank,
        "streams": streams,
    } | columns


def album(album_id, album_type, total_tracks, release_date, artist):
    release_fields = {
        "release_date": release_date,
        "release_date_precision": "day" if len(release_date) == 10 else "year",
    }
    return {
        "id": album_id,
        "name": album_id,
        "album_type": album_type,
        "total_tracks": total_tracks,
        "artists": [artist],
    } | release_fields


def playlist(playlist_id, track_count, is_public):
    return {
        "id": playlist_id,
        "name": playlist_id,
        "items": {"total": track_count},
        "public": is_public,
        "owner": {"id": playlist_id},
    }


ALBUM_X_FIELDS = {"album": {"id": "x", "release_date": "2020"}}
INPUT_TABLES = {
    "bronze_artists": [
        {"id": "a", "name": "Anna"} | make_extraction_metadata(1),
        ANA,
        BO,
        {"id": "c", "name": "Bo"},
        {"id": "d", "name": "Twin"},
        {"id": "e", "name": "twin"},
        {"id": "nameless"},
    ],
    "bronze_artist_enriched": [
        ANA | {"genres": ["old"]} | make_extraction_metadata(1),
        ANA | {"genres": [" Pop", "pop", "", "Rock", None]},
        ANA | {"popularity": 7} | make_extraction_metadata(9),
        BO | {"genres": [], "followers": {"total": 3}},
    ],
    "bronze_tracks": [
        {
            "id": "t1",
            "name": "One",
            "artists": [ANA, BO, ANA],
            "duration_ms": 60_000,
            "explicit": True,
        }
        | ALBUM_X_FIELDS,
        {"id": "t2", "name": "Two", "artists": [BO], "duration_ms": 120_000}
        | ALBUM_X_FIELDS,
        {"id": "t3", "name": "Three", "artists": [GHOST], "album": {"id": "gone"}},
    ],
    "bronze_albums": [
        album("x", "album", 2, "2020-05-01", ANA),
        album("y", "album", 5, "2020-05-04", ANA),
        album("s", "single", None, "2021", GHOST),
    ],
    "bronze_playlists": [
        playlist("p", 4, True),
        playlist("q", 8, True),
        playlist("r", 100, None),
        playlist("s", None, True),
    ],
    "chart_entries": [
        line("FR", W1, "t1", 1, 100, source="Big", peak_rank=1, weeks_on_chart=4),
        line("FR", W1, "t2", 2, 50),
        line("FR", W1, "t3", 3, 10),
        line("FR", W2, "t2", 1, 80),
        line("FR", W2, "t2", 1, 80, loaded_at=at(20)),
        line("FR", W2, "t1", 2, 60, source="Big"),
        line("FR", W4, "t2", 1, 40),
        line("FR", W4, "t3", 2, 20, artist_names="bo, jr, Someone"),
        line("BE", W2, "u", 1, 30, artist_names="TWIN"),
        line("BE", W3, "u", 11, None, artist_names="TWIN", chart_type="WEEKLY"),
    ],
}

EXPECTED_ROWS = {
    analysis.chart_movers: [
        ("FR", W1, "t1", 1, None, "new"),
        ("FR", W1, "t2", 2, None, "new"),
        ("FR", W1, "t3", 3, None, "new"),
        ("FR", W2, "t1", 2, 1, "down"),
        ("FR", W2, "t2", 1, 2, "up"),
        ("FR", W2, "t3", None, 3, "exit"),
        ("FR", W4, "t1", None, 2, "exit"),
        ("FR", W4, "t2", 1, 1, "same"),
        ("FR", W4, "t3", 2, None, "reentry"),
        ("BE", W2, "u", 1, None, "new"),
    ],
    analysis.chart_runs: [
        ("FR", "t1", W1, W2, 2, 1, 160, False),
        ("FR", "t2", W1, W4, 3, 1, 170, True),
        ("FR", "t3", W1, W1, 1, 3, 10, False),
        ("FR", "t3", W4, W4, 1, 2, 20, True),
        ("BE", "u", W2, W2, 1, 1, 30, True),
    ],
    analysis.resolve_chart_artists: [
        ("Chart artist", 1, 0, None, None),
        ("bo, jr, Someone", 1, 1, "b", "Bo, Jr"),
        ("TWIN", 2, 2, None, None),
    ],
    analysis.genre_streams: [
        ("FR", MONTH, "pop", 2, 160, 1),
        ("FR", MONTH, "rock", 2, 160, 1),
        ("FR", MONTH, None, 6, 280, 2),
        ("BE", MONTH, None, 2, 30, 0),
    ],
    analysis.credited_artist_streams: [
        ("a", "Ana", 1, 160, 80.0),
        ("b", "Bo, Jr", 2, 410, 330.0),
        ("ghost", None, 1, 30, 30.0),
    ],
    analysis.chart_catalog_coverage: [
        ("FR", MONTH, 8, 8, 6, 440, 410, 410 / 4.4),
        ("BE", MONTH, 2, 0, 0, 30, 0, 0.0),
    ],
    analysis.streams_by_release_year: [
        ("FR", 2020, 2, 410, 410 / 4.4, 160 / 4.1),
        ("FR", None, 1, 30, 30 / 4.4, 0.0),
        ("BE", None, 1, 30, 100.0, 0.0),
    ],
    analysis.label_market_share: [
        ("FR", MONTH, "Big", 1, 160, 36.36),
        ("FR", MONTH, None, 2, 280, 63.64),
        ("BE", MONTH, None, 1, 30, 100.0),
    ],
    harvest.missing_chart_weeks: [("FR", W3, W2, False), ("BE", W4, W3, True)],
    harvest.harvest_yield: [
        ("artists", W1, 1, 0, 1, 1, 1),
        ("artists", HARVESTED, 6, 1, 5, 4, 5),
        ("albums", HARVESTED, 3, 0, 3, 3, 3),
        ("tracks", HARVESTED, 3, 0, 3, 3, 3),
        ("playlists", HARVESTED, 4, 0, 4, 4, 4),
    ],
    harvest.catalog_backlog: [
        ("track", "u", 2),
        ("album", "gone", 1),
        ("artist", "ghost", 2),
    ],
    harvest.album_track_completeness: [
        ("x", 2, 2, 180_000, "complete"),
        ("y", 5, 0, None, "none"),
        ("s", None, 0, None, "unknown"),
    ],
    silver.silver_artist_profiles: [
        ("a", "Ana", 7, None, None, at(9).date(), at(9)),
        ("b", "Bo, Jr", None, 3, [], HARVESTED, at(5, 6)),
    ],
    gold.release_weekday_share: [
        (2020, 2, "Monday", 1, 50.0),
        (2020, 6, "Friday", 1, 50.0),
    ],
    dashboard.streams_over_time: [
        *[
            (W1, "FR", 160),
            (W2, "FR", 220),
            (W4, "FR", 60),
            (W2, "BE", 30),
            (W3, "BE", None),
        ],
        *[(W1, None, 160), (W2, None, 250), (W3, None, None), (W4, None, 60)],
    ],
    dashboard.streams_by_country: [("FR", 440, 3), ("BE", 30, 2)],
    dashboard.number_one_streams: [(330,)],
    dashboard.weekly_top_tracks: [
        (1, 1, "Two", "Chart artist", "FR", 40, None, None),
        (2, 2, "Three", "bo, jr, Someone", "FR", 20, None, None),
    ],
    dashboard.top_streamed_artists: [
        (1, "Bo, Jr", 250),
        (2, "Ana", 160),
        (3, None, 60),
    ],
    dashboard.artist_chart_detail: [
        (1, "Bo, Jr", 250, 1, None, None),
        (2, "Ana", 160, 1, 4, 1),
        (3, None, 60, 2, None, None),
    ],
    dashboard.artist_market_share: [
        (1, "Bo, Jr", False, 250, 250 / 4.7),
        (2, "Ana", False, 160, 160 / 4.7),
        (3, None, False, 60, 60 / 4.7),
    ],
    dashboard.artist_rank_trend: [
        *[
            (W1, "Ana", 1.0),
            (W1, "Bo, Jr", 2.0),
            (W1, None, 3.0),
            (W4, "Bo, Jr", 1.0),
            (W4, None, 2.0),
        ],
        *[(W2, "Ana", 2.0), (W2, "Bo, Jr", 1.0), (W2, None, 1.0)],
    ],
    dashboard.top_track_trend: [
        *[
            (W1, "One", 100),
            (W1, "Two", 50),
            (W1, "Three", 10),
            (W4, "Two", 40),
            (W4, "Three", 20),
        ],
        *[(W2, "One", 60), (W2, "Two", 160), (W2, "Chart title", 30)],
    ],
    dashboard.track_leaderboard: [
        (1, 1, "Two", "Chart artist", "FR", 250, 1, None, None, 2.0, None),
        (2, 1, "One", "Chart artist", "FR", 160, 1, 1, 4, 1.0, True),
        (3, 1, "Chart title", "TWIN", "BE", 30, 1, None, None, None, None),
        (4, 1, "Three", "bo, jr, Someone", "FR", 20, 2, None, None, None, None),
        (5, 1, "Three", "Chart artist", "FR", 10, 3, None, None, None, None),
    ],
    dashboard.slice_streams: [
        (W1, "FR", 1, "t1", "One", "Ana", 100, 100, 22.7273, 1, "Top 10"),
        (W1, "FR", 2, "t2", "Two", "Bo, Jr", 50, 50, 11.3636, 1, "Top 10"),
        (W1, "FR", 3, "t3", "Three", None, 10, 10, 2.2727, 1, "Top 10"),
        (W2, "FR", 1, "t2", "Two", "Bo, Jr", 80, 130, 18.1818, 2, "Top 10"),
        (W2, "FR", 1, "t2", "Two", "Bo, Jr", 80, 210, 18.1818, 2, "Top 10"),
        (W2, "FR", 2, "t1", "One", "Ana", 60, 160, 13.6364, 2, "Top 10"),
        (W4, "FR", 1, "t2", "Two", "Bo, Jr", 40, 250, 9.0909, 4, "Top 10"),
        (W4, "FR", 2, "t3", "Three", None, 20, 30, 4.5455, 4, "Top 10"),
        (W2, "BE", 1, "u", "Chart title", None, 30, 30, 100.0, 2, "Top 10"),
    ],
    dashboard.monthly_releases: [("2020-05", "album", 2), ("2021-01", "single", 1)],
    dashboard.album_length_trend: [("2020-05", 3.5)],
    dashboard.prolific_artists: [
        (1, "Ana", 2, 3.5, 2020, 2020),
        (2, None, 1, None, 2021, 2021),
    ],
    dashboard.playlist_size_mix: [
        ("micro (< 10)", 2, 66.67),
        ("medium (50-199)", 1, 33.33),
    ],
    dashboard.playlist_segments: [
        (1, "medium (50-199)", None, None, 1, 100.0, 100, 1, 33.33),
        (2, "micro (< 10)", True, None, 2, 6.0, 4, 2, 66.67),
    ],
    dashboard.playlist_kpis: [(3, 200 / 3, 52.0)],
}


def snapshot(snapshot_dir, **tables):
    for table in TABLE_SCHEMAS:
        add_snapshot_file(snapshot_dir, table, tables.get(table, []))
    return str(snapshot_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return snapshot(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    return dict(
        zip(
            EXPECTED_ROWS,
            run_in_parallel(
                spark, lambda query: query(spark, folder).toArrow(), EXPECTED_ROWS
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_report_matches_expected_rows(results, query):
    assert_same_rows(results[query], EXPECTED_ROWS[query])


def test_deduplicates_reloaded_entry_and_keeps_first_and_last_load_times(spark, folder):
    deduplicated_df = chart_loading.dedupe_chart_entries(spark, folder)
    reloaded_rows = to_sorted_tuples(
        deduplicated_df.where("copies > 1"),
        "track_id",
        "chart_date",
        "copies",
        "first_loaded_at",
        "last_loaded_at",
    )
    assert deduplicated_df.count() == 9 and reloaded_rows == [
        ("t2", W2, 2, at(5, 6), at(20))
    ]


def test_artist_rename_closes_validity_period_and_opens_new_one(spark, folder):
    history_df = silver.artist_name_history(spark, folder).where("id = 'a'")
    assert to_sorted_tuples(history_df, "name", "valid_from", "valid_to") == [
        ("Ana", at(5, 6), None),
        ("Anna", at(1), at(5, 6)),
    ]


def test_consolidation_prefers_weekly_over_daily_streams_and_uses_latest_revision(
    spark, tmp_path
):
    friday = date(2026, 1, 2)
    wednesday = date(2026, 1, 7)
    entries = [
        line("FR", W1, "both", 1, 70),
        line("FR", W1, "both", 1, 60, loaded_at=at(9)),
        line("FR", W1, "both", 1, 65, loaded_at=at(9), chart_type="WEEKLY"),
        *[line("FR", friday, "both", 1, 5, chart_type="daily")] * 2,
        *(
            line("FR", chart_date, "daily", 1, 4, chart_type="Daily")
            for chart_date in (W1, wednesday, W2)
        ),
        *(
            line("FR", chart_date, "late", 1, streams)
            for chart_date, streams in ((W1, 9), (friday, 8))
        ),
        *[
            line("FR", W1, "", 1, 1),
            line("FR", W1, "viral", 1, None),
            line("FR", W1, "other", 1, 1, chart_type="monthly"),
        ],
    ]
    assert_same_rows(
        gold.consolidate_weekly_streams(
            spark, snapshot(tmp_path, chart_entries=entries)
        ),
        [
            ("FR", W1, "both", 65, 1, 5, 65),
            ("FR", W1, "daily", None, 2, 8, 8),
            ("FR", W2, "daily", None, 1, 4, 4),
            ("FR", W1, "late", 8, 0, None, 8),
        ],
    )


def test_audit_validates_viral_and_regional_charts_separately(spark, tmp_path):
    valid_entries = [line("FR", W1, f"t{rank}", rank, 9) for rank in (1, 2, 3)] + [
        line("FR", W1, f"v{rank}", rank, None) for rank in (1, 2)
    ]
    invalid_entries = [
        line("BE", W1, track_id, rank, streams)
        for track_id, rank, streams in [("a", 1, 9), ("b", 1, 8), ("c", 4, None)]
    ]
    audit_df = quality.audit_charts(
        spark, snapshot(tmp_path, chart_entries=valid_entries + invalid_entries)
    )
    assert to_sorted_tuples(
        audit_df,
        "country",
        "chart_kind",
        "lines_without_streams",
        "skipped_ranks",
        "shared_ranks",
    ) == [
        ("BE", "regional", 1, 2, 1),
        ("FR", "regional", 0, 0, 0),
        ("FR", "viral", 0, 0, 0),
    ]
