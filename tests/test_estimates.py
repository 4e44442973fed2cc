"""Compare approximations with exact results and evaluate trained models on holdout weeks."""

import itertools

import numpy as np
import pytest

from chartmill.learning.exits import predict_exits
from chartmill.learning.segments import segment_artists
from chartmill.plans import sketches
from chartmill.queries import estimates, table
from chartmill.queries.definitions import build_sql_definition
from chartmill.queries.estimates import TRAIN_UNTIL
from chartmill.session import create_literal_df
from tests.support import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    make_input_df,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def large_sample():
    return data_dir("sf0.1")


def assert_is_quantile(value, values, probability, tolerance):
    values = np.array(values)
    assert value in values
    assert (values <= value).mean() >= probability - tolerance and (
        values < value
    ).mean() <= probability + tolerance


def test_playlist_median_rank_error_is_within_one_percent(spark, large_sample):
    query = f"SELECT size_bucket, is_public, is_collaborative, list(track_count) FROM ({build_sql_definition('sized_playlists')})"
    sizes = {
        row[:3]: row[3]
        for row in connect_duckdb(large_sample).sql(f"{query} GROUP BY ALL").fetchall()
    }
    for *segment, count, median in estimates.approx_playlist_medians(
        spark, large_sample
    ).collect():
        values = sizes.pop(tuple(segment))
        assert count == len(values)
        assert_is_quantile(median, values, 0.5, 0.01)
    assert not sizes


def test_stream_quantile_rank_error_is_within_half_a_percent(spark, large_sample):
    query = "SELECT country, lower(chart_type), list(streams) FROM chart_entries WHERE streams IS NOT NULL GROUP BY ALL"
    streams = {
        row[:2]: row[2] for row in connect_duckdb(large_sample).sql(query).fetchall()
    }
    for country, chart_type, count, *quantiles in estimates.approx_stream_quantiles(
        spark, large_sample
    ).collect():
        values = streams.pop((country, chart_type))
        assert count == len(values)
        for value, probability in zip(quantiles, [0.1, 0.5, 0.9, 0.99], strict=True):
            assert_is_quantile(value, values, probability, 0.005)
    assert not streams


def test_distinct_track_estimates_are_within_five_percent(spark, large_sample):
    rollup = (
        connect_duckdb(large_sample)
        .sql(build_sql_definition("streams_rollup"))
        .filter("chart_type IS NULL")
    )
    exact = to_sorted_tuples(
        rollup.select("country, year_month, chart_rows, unique_tracks").fetchall()
    )
    expected = [
        (*group, pytest.approx(track_count, rel=0.05, abs=1))
        for *group, track_count in exact
    ]
    assert (
        to_sorted_tuples(estimates.approx_distinct_tracks(spark, large_sample))
        == expected
    )


def test_sketch_counts_empty_track_id(spark):
    entries_df = make_input_df(
        spark, "chart_entries", {"track_id": ""}, {"track_id": ""}, {"track_id": "t"}
    )
    totals_df = sketches.distinct_track_estimates(
        sketches.monthly_track_sketches(entries_df)
    )
    assert to_sorted_tuples(totals_df, "chart_rows", "approx_tracks") == [(3, 2)] * 4


def test_similar_markets_approximates_exact_jaccard_similarity(spark, large_sample):
    query = "SELECT country, list(track_id) FROM chart_entries WHERE track_id <> '' GROUP BY 1 ORDER BY 1"
    track_sets = {
        country: set(tracks)
        for country, tracks in connect_duckdb(large_sample).sql(query).fetchall()
    }
    exact = {
        (a, b): len(track_sets[a] & track_sets[b]) / len(track_sets[a] | track_sets[b])
        for a, b in itertools.combinations(track_sets, 2)
    }
    estimated = {
        (a, b): similarity
        for a, b, similarity in estimates.similar_markets(spark, large_sample).collect()
    }
    assert (
        estimated.keys()
        >= {pair for pair, similarity in exact.items() if similarity >= 0.6}
        != set()
    )
    assert all(
        exact[pair] >= 0.45 and abs(similarity - exact[pair]) < 0.05
        for pair, similarity in estimated.items()
    )


def get_holdout_positions(folder, outcome_sql, join_condition):
    """Return weekly positions in the holdout period, each with an outcome derived from a matching later position."""
    return (
        connect_duckdb(folder)
        .sql(
            f"""WITH positions AS (SELECT *, max(chart_no) OVER (PARTITION BY country) AS charts
                               FROM ({build_sql_definition("weekly_positions")}))
            SELECT now.country, now.track_id, now.chart_date, {outcome_sql}
            FROM positions AS now
            LEFT JOIN positions AS later
              ON later.country = now.country AND later.track_id = now.track_id AND {join_condition}
            WHERE now.chart_date >= DATE '{TRAIN_UNTIL}'"""
        )
        .fetchall()
    )


def test_exit_probabilities_meet_auc_and_calibration_thresholds(spark, sample):
    backtest = predict_exits(table(spark, sample, "chart_entries"), TRAIN_UNTIL)
    outcome_sql = "now.rank, if(now.chart_no < now.charts, later.rank IS NULL, NULL)"
    expected = get_holdout_positions(
        sample, outcome_sql, "later.chart_no = now.chart_no + 1"
    )
    assert_same_rows(backtest.predictions.drop("exit_probability"), expected)
    scores = to_sorted_tuples(backtest.predictions, "exited", "exit_probability")
    assert all(0 <= score <= 1 for _, score in scores)
    pos_scores, neg_scores = (
        np.array([score for exited, score in scores if exited is label])
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    mean_probability = np.concatenate([pos_scores, neg_scores]).mean()
    exit_rate = len(pos_scores) / (len(pos_scores) + len(neg_scores))
    assert auc >= 0.8 and abs(mean_probability - exit_rate) < 0.03
    expected_metrics = {
        "area_under_roc": auc,
        "mean_probability": mean_probability,
        "exit_share": exit_rate,
    }
    assert backtest.quality == pytest.approx(expected_metrics, abs=1e-3)


def test_artist_clusters_are_compact_and_assigned_by_nearest_centroid(
    spark, large_sample
):
    features = """ln(1 + total_tracks), ln(1 + total_albums), explicit_track_count / total_tracks,
                  coalesce(career_span_years, 0)"""
    active_artists = (
        connect_duckdb(large_sample)
        .sql(build_sql_definition("gold_top_artists"))
        .filter("total_tracks > 0")
    )
    artists = active_artists.select(f"artist_id, {features}").fetchall()
    segment_by_artist = dict(
        estimates.cluster_artists(spark, large_sample)
        .select("artist_id", "segment")
        .collect()
    )
    segments = np.array([segment_by_artist.pop(artist[0]) for artist in artists])
    assert not segment_by_artist and set(segments) == set(range(5))

    points = np.array([artist[1:] for artist in artists])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.99


@pytest.mark.parametrize(
    ("track_counts", "sizes"), [([], []), ([3, 3, 0], [2]), ([1, 1, 9], [2, 1])]
)
def test_small_inputs_get_one_segment_per_distinct_feature_vector(
    spark, track_counts, sizes
):
    schema = "artist_id int, total_tracks int, total_albums int, explicit_track_count int, career_span_years int"
    artists_df = create_literal_df(
        spark,
        [
            (artist_id, count, 1, 0, None)
            for artist_id, count in enumerate(track_counts)
        ],
        schema,
    )
    assert [
        profile.artists for profile in segment_artists(artists_df).profiles
    ] == sizes
