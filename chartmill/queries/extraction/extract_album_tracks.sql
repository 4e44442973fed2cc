-- The tracks of known albums, each with its album.
-- uses: records_read, silver_albums
SELECT request_id, page_no, item_no, entry ->> 'id' AS id, entry ->> 'name' AS name,
       (entry ->> 'duration_ms')::BIGINT AS duration_ms, (entry ->> 'explicit')::BOOLEAN AS explicit,
       (entry ->> 'track_number')::BIGINT AS track_number, (entry ->> 'disc_number')::BIGINT AS disc_number,
       album.id AS album_id, album.name AS album_name, album.release_date::VARCHAR AS album_release_date,
       album_type, primary_artist_id AS album_artist_id, primary_artist_name AS album_artist_name,
       _extraction_timestamp, _extraction_date, _market
FROM records_read JOIN silver_albums AS album ON album.id = parent_id
WHERE resource = 'album_tracks'
