"""Silver and gold model definitions: each table's plan, inputs and storage layout."""

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from chartmill.plans import chart_history, gold, silver, streams

STREAMS_TABLE = "gold_track_streams"


@dataclass(frozen=True)
class Model:
    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    takes_date: bool = False

    def rows(self, read_table: Callable[[str], DataFrame], as_of: date) -> DataFrame:
        """Build the model's DataFrame, using ``read_table`` to load each input by name."""
        tables = [read_table(name) for name in self.inputs]
        return self.plan(*tables, as_of) if self.takes_date else self.plan(*tables)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort the rows so that each output file covers one sorted range of ``cluster_by``.

        ``sort_by`` alone only sorts the rows within each file, which needs no shuffle.
        """
        layout_columns = [*self.partition_by, *self.cluster_by, *self.sort_by]
        partitioned = df.repartitionByRange(*layout_columns) if self.cluster_by else df
        return (
            partitioned.sortWithinPartitions(*layout_columns) if layout_columns else df
        )


def _silver(plan: Callable[..., DataFrame], *inputs: str) -> Model:
    return Model(plan, inputs, partition_by=("extraction_date",), cluster_by=("id",))


def _build_track_streams(
    charts: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    return streams.track_streams(charts, streams.track_catalog(tracks, artists))


SILVER_MODELS = {
    "silver_artists": _silver(silver.artists, "bronze_artists"),
    "silver_albums": _silver(silver.albums, "bronze_albums", "bronze_artist_albums"),
    "silver_tracks": _silver(silver.tracks, "bronze_tracks", "bronze_album_tracks"),
    "silver_playlists": _silver(silver.playlists, "bronze_playlists"),
}
GOLD_MODELS = {
    "gold_top_artists": Model(
        gold.top_artists, ("silver_artists", "silver_tracks", "silver_albums")
    ),
    "gold_album_trends": Model(gold.album_trends, ("silver_albums",), takes_date=True),
    "gold_release_patterns": Model(gold.release_patterns, ("silver_albums",)),
    "gold_playlist_insights": Model(gold.playlist_insights, ("silver_playlists",)),
    STREAMS_TABLE: Model(
        _build_track_streams,
        ("chart_entries", "silver_tracks", "silver_artists"),
        partition_by=("year_month",),
        sort_by=("country", "chart_date"),
    ),
}
MODELS = SILVER_MODELS | GOLD_MODELS
CATALOG_MODELS = MODELS.keys() - {STREAMS_TABLE}

# Tables excluded from a refresh. They are built on demand and have no downstream tables.
OPTIONAL_MODELS = {
    "silver_artist_profiles": _silver(silver.artist_profiles, "bronze_artist_enriched"),
    "gold_weekly_streams": Model(
        chart_history.weekly_streams,
        ("chart_entries",),
        sort_by=("week_start", "country"),
    ),
}
ALL_MODELS = ChainMap(MODELS, OPTIONAL_MODELS)
