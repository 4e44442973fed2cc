-- The distinct artists that any named version of a track credits.
SELECT DISTINCT * FROM (
    SELECT id AS track_id, unnest(artists).id AS artist_id
    FROM (SELECT * FROM bronze_tracks UNION ALL SELECT * FROM bronze_album_tracks)
    WHERE id IS NOT NULL AND name IS NOT NULL
)
WHERE artist_id IS NOT NULL
