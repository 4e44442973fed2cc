-- Each album's declared tracks against those harvested.
-- uses: silver_albums, silver_tracks
SELECT album.id AS album_id, total_tracks, count(track.id) AS found_tracks, sum(duration_ms)::BIGINT AS duration_ms,
       CASE WHEN total_tracks IS NULL THEN 'unknown' WHEN found_tracks = total_tracks THEN 'complete'
            WHEN found_tracks > total_tracks THEN 'surplus' WHEN found_tracks = 0 THEN 'none'
            ELSE 'partial' END AS status
FROM silver_albums AS album
LEFT JOIN silver_tracks AS track ON track.album_id = album.id
GROUP BY album.id, total_tracks
