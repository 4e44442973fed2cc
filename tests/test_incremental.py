import random
from datetime import date

import pytest

from chartmill.jobs import incremental
from chartmill.jobs.tables import write_model_table
from chartmill.operators.skew import HOT_KEY_SETTING
from chartmill.plans import silver, streams
from chartmill.queries import gold
from chartmill.queries.definitions import build_sql_definition
from chartmill.sources import staging
from chartmill.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    data_dir,
    connect_duckdb,
    make_input_df,
    settings,
    stopping_at,
    list_table_files,
    to_sorted_tuples,
)


def tracks(spark, *versions):
    records = (
        {
            "id": track_id,
            "name": name,
            "_extraction_timestamp": at(day),
            "_extraction_date": at(day).date(),
        }
        for track_id, name, day in versions
    )
    return silver.tracks(make_input_df(spark, "bronze_tracks", *records))


def test_merge_keeps_same_version_as_full_rebuild(spark, warehouse):
    def merge(load_id):
        return to_sorted_tuples(
            incremental.merge_silver(warehouse, "silver_tracks", batch_df, load_id),
            "id",
            "name",
            "action",
        )

    def list_partition_files(day):
        return list_table_files(
            warehouse, "silver_tracks", f"extraction_date=2026-01-{day}"
        )

    existing_df = tracks(
        spark, ("moved", "x", 1), ("late", "x", 2), ("tie", "x", 2), ("same", "x", 9)
    )
    batch_df = tracks(
        spark,
        ("moved", "y", 3),
        ("late", "older", 1),
        ("tie", "a", 2),
        ("same", "x", 9),
        ("new", "z", 3),
    )
    write_model_table(warehouse, "silver_tracks", existing_df)
    unaffected_files = list_partition_files("09")
    with stopping_at(staging, "_finish", call=2), pytest.raises(SimulatedCrash):
        merge("week")

    assert merge("week") == [
        ("late", "x", "unchanged"),
        ("moved", "y", "updated"),
        ("new", "z", "inserted"),
        ("same", "x", "unchanged"),
        ("tie", "a", "updated"),
    ]
    assert (
        list_partition_files("01") == []
        and list_partition_files("09") == unaffected_files != []
    )
    files_after_merge = list_partition_files("")
    assert {action for *_, action in merge("again")} == {"unchanged"}
    assert list_partition_files("") == files_after_merge


def test_restatement_matches_full_rebuild_without_rewriting_earlier_months(
    spark, warehouse
):
    def make_chart_entries(*rows):
        columns = ("country", "track_id", "chart_date", "streams")
        return make_input_df(
            spark,
            "chart_entries",
            *(dict(zip(columns, row, strict=True)) for row in rows),
        )

    def list_january_files():
        return list_table_files(warehouse, "gold_track_streams", "year_month=2026-01")

    january, february, march = (date(2026, month, 5) for month in (1, 2, 3))
    existing_df = make_chart_entries(
        *(
            (country, "t", day, 10)
            for country in ("FR", "BE", "CH")
            for day in (january, february, march)
        )
    )
    batch_df = make_chart_entries(
        ("FR", "t", february, 10), ("BE", "u", march, None), ("LU", "t", march, 1)
    )
    catalog_df = streams.track_catalog(
        tracks(spark), silver.artists(make_input_df(spark, "bronze_artists"))
    )
    before_df = streams.track_streams(existing_df, catalog_df)
    after_df = streams.track_streams(existing_df.union(batch_df), catalog_df)
    write_model_table(warehouse, "gold_track_streams", before_df)
    unaffected_files = list_january_files()

    def restate(new_entries_df, load_id):
        return incremental.restate_track_streams(
            warehouse, new_entries_df, catalog_df, load_id
        )

    with stopping_at(Warehouse, "_register"), pytest.raises(SimulatedCrash):
        restate(batch_df, "week")
    assert_same_rows(restate(batch_df, "week"), after_df.exceptAll(before_df))
    assert_same_rows(warehouse.read("gold_track_streams"), after_df)
    assert list_january_files() == unaffected_files != []
    assert restate(make_chart_entries(), "nothing").isEmpty()


@pytest.mark.parametrize("hot_rows", ["1", "100000"], ids=["sliced", "plain"])
def test_successive_restatements_match_full_rebuild_with_duplicates_nulls_and_zeros(
    spark, warehouse, hot_rows
):
    def make_random_entries(count, candidate_dates):
        choices = {
            "country": ["FR", "BE"],
            "track_id": "tttu",
            "streams": [None, 0, 5, 5, -5],
            "chart_date": candidate_dates,
        }
        rows = (
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        )
        return make_input_df(spark, "chart_entries", *rows)

    rng = random.Random(0)
    dates = [date(2026, month, 5) for month in (1, 2, 3, 4)]
    catalog_df = streams.track_catalog(
        tracks(spark, ("u", "Known", 1)),
        silver.artists(make_input_df(spark, "bronze_artists")),
    )
    charts_df = make_random_entries(120, dates)
    write_model_table(
        warehouse, "gold_track_streams", streams.track_streams(charts_df, catalog_df)
    )
    for load_id, batch_df in {
        "late": make_random_entries(9, dates[1:2]),
        "new": make_random_entries(9, dates[3:]),
    }.items():
        before_df = warehouse.read("gold_track_streams")
        charts_df = charts_df.union(batch_df)
        with settings(spark, {HOT_KEY_SETTING: hot_rows}):
            changes_df = incremental.restate_track_streams(
                warehouse, batch_df, catalog_df, load_id
            )
        after_df = streams.track_streams(charts_df, catalog_df)
        assert_same_rows(warehouse.read("gold_track_streams"), after_df)
        assert_same_rows(changes_df, after_df.exceptAll(before_df))


def test_restated_rows_are_the_difference_of_two_full_builds(spark):
    conn = connect_duckdb(data_dir("sf0.01"))
    conn.execute(f"CREATE TABLE new AS {build_sql_definition('gold_track_streams')}")
    conn.execute(
        "CREATE TABLE early AS FROM chart_entries WHERE loaded_at < TIMESTAMPTZ '2026-04-20 00:00:00Z'"
    )
    conn.execute("CREATE OR REPLACE VIEW chart_entries AS SELECT * FROM early")
    expected = conn.sql(
        f"SELECT * FROM new EXCEPT ALL ({build_sql_definition('gold_track_streams')})"
    ).to_arrow_table()
    assert_same_rows(
        gold.restate_track_streams(spark, data_dir("sf0.01")).toArrow(), expected
    )
