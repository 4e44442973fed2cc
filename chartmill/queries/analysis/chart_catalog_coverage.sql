-- How much of each country's monthly chart the catalog can enrich.
-- uses: gold_track_streams, silver_tracks
SELECT *, 100 * artist_streams::DOUBLE / nullif(streams, 0) AS pct_artist_streams
FROM (
    SELECT country, year_month, count(*) AS chart_rows,
           count(*) FILTER (track_id IN (SELECT id FROM silver_tracks)) AS track_rows,
           count(artist_name) AS artist_rows, coalesce(sum(streams), 0)::BIGINT AS streams,
           coalesce(sum(streams) FILTER (artist_name IS NOT NULL), 0)::BIGINT AS artist_streams
    FROM gold_track_streams
    GROUP BY 1, 2
)
