import itertools
import random

import pytest
from pyspark.sql.functions import desc

from chartmill.operators import cleaning, ranking, windows
from chartmill.operators.history import build_change_history
from chartmill.operators.joins import lookup
from chartmill.operators.skew import HOT_KEY_SETTING, build_hot_key_predicate
from chartmill.session import create_literal_df
from tests.support import assert_same_rows, at, settings, to_sorted_tuples


@pytest.fixture
def many_slices(spark):
    with settings(
        spark,
        {
            HOT_KEY_SETTING: "10",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


def test_latest_by_key_breaks_ties_independently_of_partitioning(spark):
    versions = [
        ("a", "old", at(1)),
        ("a", None, at(2)),
        ("a", "y", at(2)),
        ("a", "x", at(2)),
        (None, "z", at(1)),
    ]
    for num_partitions in (1, 4):
        df = create_literal_df(
            spark, versions * 2, "id string, name string, seen timestamp"
        ).repartition(num_partitions)
        assert_same_rows(
            cleaning.latest_by_key(df, ["id"], "seen"),
            [("a", "x", at(2)), (None, "z", at(1))],
        )


def test_find_new_rows_is_null_safe_and_deduplicates(spark):
    candidates_df = create_literal_df(
        spark, [(1, None), (2, None), (2, None), (None, 1)], "a int, b int"
    )
    existing_df = create_literal_df(
        spark, [(1, None), (1, None), (9, 9)], "a int, b int"
    )
    assert_same_rows(
        cleaning.find_new_rows(candidates_df, existing_df), [(2, None), (None, 1)]
    )


def test_pad_nested_dates_preserves_schema_and_other_fields(spark):
    album_struct = "struct<name: string, release_date: string>"
    schema = f"release_date string, album {album_struct}, editions array<{album_struct}>, other struct<release_date: int>"
    df = create_literal_df(
        spark,
        [("1996", ("1996", "1996-03"), [("x", "96"), None], (1996,)), (None,) * 4],
        schema,
    )
    padded_df = cleaning.pad_nested_dates(df)
    assert padded_df.schema == df.schema
    assert_same_rows(
        padded_df,
        [
            ("1996-01-01", ("1996", "1996-03-01"), [("x", "96-01-01"), None], (1996,)),
            (None,) * 4,
        ],
    )


def test_lookup_matches_null_keys_only_on_request(spark):
    fact_df = create_literal_df(spark, [("a",), ("b",), (None,)], "key string")
    dimension_df = create_literal_df(
        spark, [("a", 1), (None, 2)], "key string, value int"
    )
    assert_same_rows(
        lookup(fact_df, dimension_df, ["key"]), [("a", 1), ("b", None), (None, None)]
    )
    assert_same_rows(
        lookup(fact_df, dimension_df, ["key"], match_nulls=True),
        [("a", 1), ("b", None), (None, 2)],
    )
    assert_same_rows(
        lookup(fact_df, dimension_df, ["key"], "left_anti"), [("b",), (None,)]
    )


def test_only_keys_larger_than_a_partition_are_hot(spark, many_slices):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 10 END AS key"
    )
    assert_same_rows(
        df.where(build_hot_key_predicate(df, ["key"])).distinct(), [(-1,), (None,)]
    )
    assert build_hot_key_predicate(df.where("key >= 0"), ["key"]) is None
    assert build_hot_key_predicate(df.limit(0), ["key"]) is None


def test_range_slices_split_group_of_identical_rows(spark, many_slices):
    duplicates_df = spark.range(0, 800, numPartitions=16).selectExpr(
        "'a' AS key", "1 AS step", "1L AS value"
    )
    sliced_df = windows.add_range_slices(duplicates_df, ["key"], ["step"])
    assert (
        max(
            size
            for _, size in sliced_df.groupBy(windows.SLICE_COLUMN).count().collect()
        )
        <= 200
    )
    totals_df = windows.add_running_total(
        sliced_df, ["key"], ["step"], "value", "total"
    )
    assert_same_rows(totals_df.select("total"), [(n,) for n in range(1, 801)])


def test_running_totals_with_skew_handling_match_python_reference(spark, many_slices):
    rng = random.Random(0)
    keys = [None, None, None, "hot", "hot", "hot", *"abcde"]
    rows = [
        (rng.choice(keys), step, None if step < 150 else rng.choice([None, -1, 5]))
        for step in range(400)
    ]
    totals, expected = {}, []
    for key, step, value in rows:
        if value is not None:
            totals[key] = totals.get(key, 0) + value
        expected.append((key, step, value, totals.get(key)))

    def add_total(df):
        return windows.add_running_total(df, ["key"], ["step"], "value", "total")

    input_df = create_literal_df(spark, rows, "key string, step int, value bigint")
    assert_same_rows(
        windows.apply_with_skew_handling(input_df, ["key"], ["step"], add_total),
        expected,
    )


def test_hot_key_history_merges_unchanged_periods_across_slices(spark, many_slices):
    states = ["x"] * 150 + [None, None, "y", "x"] + ["x"] * 100 + ["z"]
    rows = [("hot", step, state) for step, state in enumerate(states)] + [
        ("cold", 0, None),
        ("cold", 1, None),
    ]
    observations_df = create_literal_df(
        spark, rows * 2, "id string, step int, state string"
    )
    history_df = build_change_history(observations_df, "id", "step", ["state"])
    periods = [
        (1, "x", 0, 150),
        (2, None, 150, 152),
        (3, "y", 152, 153),
        (4, "x", 153, 254),
        (5, "z", 254, None),
    ]
    assert_same_rows(
        history_df,
        [("cold", 1, None, 0, None), *(("hot", *period) for period in periods)],
    )


def test_group_share_groups_null_keys_and_is_null_for_zero_total(spark):
    df = create_literal_df(
        spark,
        [(None, 1), (None, 2), ("zero", 0), ("a", None), ("a", 4)],
        "key string, value bigint",
    )
    shares_df = windows.add_group_share(df, ["key"], "value", "share", 1)
    assert_same_rows(
        shares_df,
        [
            (None, 1, 33.3),
            (None, 2, 66.7),
            ("zero", 0, None),
            ("a", None, None),
            ("a", 4, 100.0),
        ],
    )


def test_rows_are_numbered_without_gaps_across_partitions(spark, many_slices):
    df = spark.range(1000).repartition(5)
    order_by = [desc("id")]
    assert_same_rows(
        ranking.add_global_row_number(df, order_by),
        [(1000 - n, n) for n in range(1000)],
    )
    assert_same_rows(
        ranking.paginate(df, order_by, page=3, size=2), [(5, 995), (6, 994)]
    )
    assert ranking.add_global_row_number(df.limit(0), order_by).isEmpty()
    with pytest.raises(ValueError):
        ranking.paginate(df, order_by, page=0, size=2)


@pytest.mark.parametrize(
    ("slices", "tail"),
    [(4, [(3, "c", False, 1), (4, "d", False, None)]), (3, [(3, "Rest", True, 1)])],
)
def test_top_n_aggregates_remainder_only_when_groups_exceed_limit(spark, slices, tail):
    groups_df = create_literal_df(
        spark,
        [("Rest", 5), (None, 5), ("c", 1), ("d", None)],
        "name string, value bigint",
    )
    top_n_df = ranking.top_n_with_rest(groups_df, "name", "value", slices, "Rest")
    assert_same_rows(top_n_df, [(1, "Rest", False, 5), (2, None, False, 5), *tail])


@pytest.mark.parametrize(
    ("count", "sizes"), [(0, []), (100, [50, 50]), (101, [50, 50, 1])]
)
def test_every_id_is_in_exactly_one_batch(spark, many_slices, count, sizes):
    ids = [f"id{n}" for n in range(count)]
    df = create_literal_df(
        spark, [(value,) for value in [None, *ids, *ids]], "id string"
    )
    batches = to_sorted_tuples(ranking.batch_ids(df, "id", 50))
    assert [(batch_number, size) for batch_number, size, _ in batches] == list(
        enumerate(sizes, start=1)
    )
    assert sorted(
        itertools.chain.from_iterable(ids_csv.split(",") for *_, ids_csv in batches)
    ) == sorted(ids)
