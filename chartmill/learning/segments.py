"""Segment artists by catalog activity using k-means clustering."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, struct

from chartmill.session import observe_row_count, run_in_parallel, materialize

log = logging.getLogger(__name__)

FEATURES = {
    "log_tracks": "log1p(total_tracks)",
    "log_albums": "log1p(total_albums)",
    "explicit_share": "explicit_track_count / total_tracks",
    "career_years": "double(coalesce(career_span_years, 0))",
}
# K-means only converges to a local optimum, so run it with several seeds and keep the best model.
_KMEANS_RESTARTS = 4


@dataclass(frozen=True)
class Segmentation:
    """Artist segment assignments, plus the size and feature means of each segment."""

    artists: DataFrame
    profiles: Sequence[Row]


def _standardise_features(artists: DataFrame) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    stats = artists.select(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    ).first()
    return [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats, strict=True)
    ]


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means on distinct points weighted by frequency, since most artists share a feature vector with others."""
    observed_df, get_point_count = observe_row_count(
        points.groupBy("features").agg(expr("double(count(*)) AS weight"))
    )
    weighted_points = materialize(observed_df)
    if get_point_count() <= num_segments:
        return sorted(row["features"] for row in weighted_points.collect()) or [
            [0.0] * len(FEATURES)
        ]
    vectors = weighted_points.withColumn("features", array_to_vector("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="weight", maxIter=100, tol=1e-3
        ).fit(vectors)

    best_model = min(
        run_in_parallel(points.sparkSession, fit, range(_KMEANS_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def segment_artists(top_artists: DataFrame, num_segments: int = 5) -> Segmentation:
    """Cluster artists that have tracks into at most ``num_segments`` segments, numbered by catalog size."""
    artist_columns = ["artist_id", "total_tracks", "total_albums"]
    features_df = top_artists.where("total_tracks > 0").selectExpr(
        *artist_columns,
        *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
    )
    artists = materialize(features_df)
    scaled_features = _standardise_features(artists)
    centroids = _fit_centroids(
        artists.select(array(*scaled_features).alias("features")), num_segments
    )
    distances = array(
        *(
            sum(
                (value - coord) ** 2
                for value, coord in zip(scaled_features, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    nearest_centroid = expr("int(array_position(distances, array_min(distances)) - 1)")
    assignments = artists.withColumn("distances", distances).withColumn(
        "segment", nearest_centroid
    )
    means = [avg(name).alias(name) for name in FEATURES]
    profiles = sorted(
        assignments.groupBy("segment")
        .agg(expr("count(*) AS artists"), *means)
        .collect()
    )
    for profile in profiles:
        log.info("artist segment: %s", profile.asDict())
    return Segmentation(assignments.select(*artist_columns, "segment"), profiles)
