-- Each country's streams by the release year of the track.
-- uses: gold_track_streams
SELECT * EXCLUDE (explicit_streams),
       100 * streams::DOUBLE / nullif(sum(streams) OVER (PARTITION BY country), 0) AS pct_of_country,
       100 * coalesce(explicit_streams, 0)::DOUBLE / nullif(streams, 0) AS pct_explicit
FROM (
    SELECT country, year(album_release_date) AS release_year, count(DISTINCT track_id) AS track_count,
           coalesce(sum(streams), 0)::BIGINT AS streams, sum(streams) FILTER (explicit) AS explicit_streams
    FROM gold_track_streams
    GROUP BY 1, 2
)
