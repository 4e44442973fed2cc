-- The failures of each of the 25 rules.
-- uses: silver_artists, silver_albums, silver_tracks, silver_playlists, gold_top_artists, gold_playlist_insights
WITH entities AS (
    SELECT 'silver_artists' AS source, id, name, extraction_date FROM silver_artists
    UNION ALL SELECT 'silver_albums', id, name, extraction_date FROM silver_albums
    UNION ALL SELECT 'silver_tracks', id, name, extraction_date FROM silver_tracks
    UNION ALL SELECT 'silver_playlists', id, name, extraction_date FROM silver_playlists
), silver(checked) AS (
    VALUES ('silver_artists'), ('silver_albums'), ('silver_tracks'), ('silver_playlists')
), results(table_name, column_name, check_name, failures) AS (
    SELECT checked, 'id', 'not_null', (SELECT count(*) - count(id) FROM entities WHERE source = checked)
    FROM silver
    UNION ALL
    SELECT checked, 'name', 'not_null', (SELECT count(*) - count(name) FROM entities WHERE source = checked)
    FROM silver
    UNION ALL
    SELECT checked, 'extraction_date', 'not_null',
           (SELECT count(*) - count(extraction_date) FROM entities WHERE source = checked)
    FROM silver
    UNION ALL
    SELECT checked, 'id', 'unique',
           (SELECT count(id) FROM (SELECT id FROM entities WHERE source = checked GROUP BY id HAVING count(*) > 1))
    FROM silver
    UNION ALL
    SELECT 'silver_artists', 'extraction_timestamp', 'not_null', count(*) - count(extraction_timestamp)
    FROM silver_artists
    UNION ALL
    SELECT 'silver_albums', 'album_type', 'accepted_values', count(DISTINCT album_type)
    FROM silver_albums WHERE album_type NOT IN ('album', 'single', 'compilation')
    UNION ALL
    SELECT 'gold_top_artists', unnest(['artist_id', 'artist_name', 'total_tracks', 'total_albums']), 'not_null',
           count(*) - unnest([count(artist_id), count(artist_name), count(total_tracks), count(total_albums)])
    FROM gold_top_artists
    UNION ALL
    SELECT 'gold_top_artists', 'artist_id', 'unique', count(artist_id)
    FROM (SELECT artist_id FROM gold_top_artists GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_playlist_insights', 'size_bucket', 'not_null', count(*) - count(size_bucket)
    FROM gold_playlist_insights
    UNION ALL
    SELECT 'gold_playlist_insights', 'size_bucket', 'accepted_values', count(DISTINCT size_bucket)
    FROM gold_playlist_insights
    WHERE size_bucket NOT IN ('micro (< 10)', 'small (10-49)', 'medium (50-199)', 'large (200-999)', 'mega (1000+)')
)
SELECT *, failures = 0 AS passed FROM results
