from datetime import date

import pytest

from chartmill.plans import stream_reports
from chartmill.plans.stream_reports import ChartLines, StreamFilter
from chartmill.queries import dashboard, gold
from chartmill.queries.definitions import build_sql_definition
from tests.support import assert_same_rows, data_dir, connect_duckdb, to_sorted_tuples

REPORTS = [
    "stream_kpis",
    "streams_over_time",
    "streams_by_country",
    "number_one_streams",
    "weekly_top_tracks",
    "artist_chart_detail",
    "artist_market_share",
    "artist_rank_trend",
    "top_track_trend",
    "track_leaderboard",
]


@pytest.fixture(scope="module")
def track_streams(spark):
    return gold.gold_track_streams(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def controls(track_streams):
    artists = [
        name
        for (name,) in to_sorted_tuples(
            track_streams.select("artist_name").dropna().distinct()
        )
    ][::2]
    return StreamFilter(
        ["FR", "GLOBAL"], date(2025, 10, 9), date(2026, 3, 12), "weekly", artists
    )


@pytest.fixture(scope="module")
def filtered_tables(controls):
    """Return a DuckDB connection to the sample tables with the dashboard filters applied to chart_entries."""
    conn = connect_duckdb(data_dir("sf0.001"))
    conn.execute(
        f"""CREATE TABLE passing AS SELECT * FROM chart_entries
            WHERE country IN ? AND chart_date BETWEEN ? AND ? AND chart_type = ?
              AND track_id IN (SELECT track_id FROM ({build_sql_definition("gold_track_streams")}) WHERE artist_name IN ?)""",
        [
            controls.countries,
            controls.start,
            controls.end,
            controls.chart_type,
            controls.artists,
        ],
    )
    return conn.execute("CREATE OR REPLACE VIEW chart_entries AS SELECT * FROM passing")


@pytest.mark.parametrize("name", REPORTS)
def test_filtered_reports_from_charts_and_gold_match_sql(
    spark, track_streams, controls, filtered_tables, name
):
    expected = filtered_tables.sql(build_sql_definition(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(
        getattr(dashboard, name)(spark, data_dir("sf0.001"), controls), expected
    )
    assert_same_rows(
        getattr(stream_reports, name)(ChartLines(track_streams).filtered(controls)),
        expected,
    )


def test_leaderboard_page_matches_slice_of_full_leaderboard(track_streams):
    chart_lines = ChartLines(track_streams)
    page_df = stream_reports.track_leaderboard(chart_lines, page=3)
    assert page_df.count() == 25
    assert_same_rows(
        page_df, stream_reports.track_leaderboard(chart_lines).where("page_no = 3")
    )


def test_empty_selection_still_returns_kpis_and_grand_total(track_streams):
    empty_selection = ChartLines(track_streams).filtered(StreamFilter(countries=[]))
    assert to_sorted_tuples(stream_reports.stream_kpis(empty_selection)) == [
        (None, 0, 0, 0)
    ]
    assert to_sorted_tuples(stream_reports.streams_rollup(empty_selection)) == [
        (None, None, None, 0, None, 0, 0)
    ]
