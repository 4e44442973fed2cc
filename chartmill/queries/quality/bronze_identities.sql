-- The id, name and extraction time of every catalog record.
SELECT 'bronze_artists' AS table_name, id, name, _extraction_timestamp FROM bronze_artists
UNION ALL SELECT 'bronze_albums', id, name, _extraction_timestamp FROM bronze_albums
UNION ALL SELECT 'bronze_artist_albums', id, name, _extraction_timestamp FROM bronze_artist_albums
UNION ALL SELECT 'bronze_tracks', id, name, _extraction_timestamp FROM bronze_tracks
UNION ALL SELECT 'bronze_album_tracks', id, name, _extraction_timestamp FROM bronze_album_tracks
UNION ALL SELECT 'bronze_playlists', id, name, _extraction_timestamp FROM bronze_playlists
