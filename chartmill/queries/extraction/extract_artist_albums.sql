-- The albums in the discographies of known artists.
-- uses: records_read, silver_artists
SELECT request_id, page_no, item_no, parent_id AS artist_id, entry ->> 'id' AS id, entry ->> 'name' AS name,
       entry ->> 'album_type' AS album_type, (entry ->> 'total_tracks')::BIGINT AS total_tracks,
          CASE WHEN released SIMILAR TO '\d+' THEN released || '-01-01'
               WHEN released SIMILAR TO '[^-]*-\d+' THEN released || '-01'
               ELSE released END AS release_date,
       entry ->> 'release_date_precision' AS release_date_precision, _extraction_timestamp, _extraction_date, _market
FROM (SELECT *, entry ->> 'release_date' AS released FROM records_read)
WHERE resource = 'artist_albums' AND parent_id IN (SELECT id FROM silver_artists)
