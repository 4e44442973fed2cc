-- Monthly streams per country and genre.
-- uses: silver_tracks
WITH listed AS (
    SELECT id AS artist_id, unnest(genres) AS spelling
    FROM (SELECT * FROM bronze_artist_enriched WHERE genres IS NOT NULL
          QUALIFY _extraction_timestamp = max(_extraction_timestamp) OVER (PARTITION BY id))
), artist_genres AS (
    SELECT DISTINCT artist_id,
           lower(regexp_replace(spelling, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS genre
    FROM listed WHERE genre <> ''
)
SELECT country, strftime(chart_date, '%Y-%m') AS year_month, genre, count(*) AS chart_rows,
       sum(streams)::BIGINT AS streams, count(DISTINCT primary_artist_id) AS artist_count
FROM chart_entries
LEFT JOIN silver_tracks ON id = track_id
LEFT JOIN artist_genres ON artist_id = primary_artist_id
GROUP BY 1, 2, 3
