-- Requests, records and success of each of the six catalog resources.
-- uses: extract_search_records, extract_artist_albums, extract_album_tracks
WITH landed AS (
    SELECT resource FROM extract_search_records
    UNION ALL SELECT 'artist_albums' FROM extract_artist_albums
    UNION ALL SELECT 'album_tracks' FROM extract_album_tracks
), broken AS (
    SELECT resource, request_id FROM api_request_outcomes WHERE outcome IN ('failed', 'missing')
), skipped AS (
    SELECT DISTINCT resource, parent_id FROM api_pages JOIN broken USING (resource, request_id)
    WHERE resource = 'artist_albums' AND parent_id IN (SELECT id FROM silver_artists)
       OR resource = 'album_tracks' AND parent_id IN (SELECT id FROM silver_albums)
)
SELECT *, resource IN ('artist_albums', 'album_tracks') OR broken_requests = 0 AS success
FROM (
    SELECT chosen AS resource,
           (SELECT count(*) FROM api_request_outcomes WHERE resource = chosen) AS request_count,
           (SELECT count(*) FROM broken WHERE resource = chosen) AS broken_requests,
           (SELECT count(*) FROM landed WHERE resource = chosen) AS record_count,
           (SELECT count(*) FROM skipped WHERE resource = chosen) AS parents_skipped
    FROM unnest(['albums', 'artists', 'tracks', 'playlists', 'artist_albums', 'album_tracks']) AS resources(chosen)
)
