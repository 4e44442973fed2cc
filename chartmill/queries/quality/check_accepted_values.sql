-- The album types outside the accepted list.
-- uses: silver_albums
SELECT table_name, album_type, count(*) AS occurrences
FROM (
    SELECT 'bronze_albums' AS table_name, album_type FROM bronze_albums
    UNION ALL SELECT 'bronze_artist_albums', album_type FROM bronze_artist_albums
    UNION ALL SELECT 'silver_albums', album_type FROM silver_albums
)
WHERE album_type NOT IN ('album', 'single', 'compilation')
GROUP BY 1, 2
