-- How many records of each upload day a compaction before 2026-03-01 keeps and archives.
WITH records AS (
    SELECT 'bronze_artists' AS table_name, * FROM bronze_artists
    UNION ALL BY NAME SELECT 'bronze_albums' AS table_name, * FROM bronze_albums
    UNION ALL BY NAME SELECT 'bronze_artist_albums' AS table_name, * FROM bronze_artist_albums
    UNION ALL BY NAME SELECT 'bronze_tracks' AS table_name, * FROM bronze_tracks
    UNION ALL BY NAME SELECT 'bronze_album_tracks' AS table_name, * FROM bronze_album_tracks
    UNION ALL BY NAME SELECT 'bronze_playlists' AS table_name, * FROM bronze_playlists
), versions AS (
    SELECT *, [year, month, day] < [2026, 3, 1] AS is_old, is_old AND id IS NOT NULL AND name IS NOT NULL AS competes
    FROM (SELECT *, count(*) AS copies FROM records GROUP BY ALL)
), judged AS (
    SELECT *, rank() OVER (PARTITION BY table_name, id, competes ORDER BY _extraction_timestamp DESC) AS age
    FROM versions
)
SELECT table_name, year, month, day, sum(copies)::BIGINT AS rows_before,
       sum(CASE WHEN NOT is_old THEN copies WHEN competes AND age = 1 THEN 1 ELSE 0 END)::BIGINT AS rows_kept,
       rows_before - rows_kept AS rows_archived
FROM judged GROUP BY 1, 2, 3, 4
