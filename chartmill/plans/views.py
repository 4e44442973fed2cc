"""Serving views for the dashboard. Each view is a Spark SQL query over a single gold table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartmill.functions.labels import flag_label, rank_bucket
from chartmill.plans.streams import OUTPUT_COLUMNS


@dataclass(frozen=True)
class View:
    source: str
    description: str
    query: str

    def over(self, df: DataFrame) -> DataFrame:
        """Apply the query to a DataFrame with the source table's schema, without publishing the view."""
        return df.sparkSession.sql(self.query, source=df)


def _rounded(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a rounded ratio of integers, using decimal division so ties round away from zero."""
    return f"double(round(CAST({numerator} AS DECIMAL(19, 0)) / nullif({denominator}, 0), {scale}))"


# year_month is a partition column, so finding the latest month reads no column data from the files.
_IN_LATEST_MONTH = "year_month = (SELECT max(year_month) FROM {source})"

VIEWS = {
    "view_streams": View(
        "gold_track_streams",
        "Chart lines with catalog data, a month label, streams in millions and a rank tier.",
        f"""SELECT {", ".join(OUTPUT_COLUMNS)},
                   date_format(chart_date, 'MMM yyyy') AS month_label,
                   {_rounded("streams", "1000000", 2)} AS streams_m,
                   {rank_bucket("rank")} AS rank_bucket
            FROM {{source}}""",
    ),
    "view_artists": View(
        "gold_top_artists",
        "Catalog activity per artist, with the share of explicit tracks.",
        f"""SELECT *, {_rounded("100 * explicit_track_count", "total_tracks", 1)} AS pct_explicit
            FROM {{source}}""",
    ),
    "view_album_trends": View(
        "gold_album_trends",
        "Releases per month, album type and artist name.",
        "SELECT * EXCEPT (primary_artist_id) FROM {source}",
    ),
    "view_release_patterns": View(
        "gold_release_patterns",
        "Releases by season and weekday, with the cadence of each artist.",
        "SELECT * EXCEPT (primary_artist_id) FROM {source}",
    ),
    "view_playlist_insights": View(
        "gold_playlist_insights",
        "Playlist segments, with labels for visibility and collaboration.",
        f"""SELECT *,
                   {flag_label("is_public", "Publique", "Privée")} AS visibilite,
                   {flag_label("is_collaborative", "Collaborative", "Solo")} AS type_edition
            FROM {{source}}""",
    ),
    "view_latest_week": View(
        "gold_track_streams",
        "The lines of the latest chart date, by country and rank. A country that lags behind is absent.",
        f"""SELECT chart_date, country, rank, track_name, artist_names, streams, peak_rank, weeks_on_chart,
                   {rank_bucket("rank")} AS rank_bucket
            FROM {{source}}
            WHERE {_IN_LATEST_MONTH}
              AND chart_date = (SELECT max(chart_date) FROM {{source}} WHERE {_IN_LATEST_MONTH})
            ORDER BY country, rank NULLS LAST""",
    ),
}
