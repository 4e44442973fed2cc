-- The ids that other rows point to but the catalog lacks.
-- uses: silver_tracks, silver_albums, silver_artists
SELECT entity, id, count(*) AS reference_count
FROM (
    SELECT 'track' AS entity, track_id AS id FROM chart_entries WHERE track_id NOT IN (SELECT id FROM silver_tracks)
    UNION ALL
    SELECT 'album', album_id FROM silver_tracks WHERE album_id NOT IN (SELECT id FROM silver_albums)
    UNION ALL
    SELECT 'artist', primary_artist_id
    FROM (SELECT primary_artist_id FROM silver_tracks UNION ALL SELECT primary_artist_id FROM silver_albums)
    WHERE primary_artist_id NOT IN (SELECT id FROM silver_artists)
)
WHERE id <> ''
GROUP BY 1, 2
