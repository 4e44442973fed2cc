-- The records of the unbroken searches.
-- uses: records_read
SELECT resource, request_id, page_no, item_no, entry ->> 'id' AS id, entry ->> 'name' AS name,
          CASE WHEN released SIMILAR TO '\d+' THEN released || '-01-01'
               WHEN released SIMILAR TO '[^-]*-\d+' THEN released || '-01'
               ELSE released END AS release_date,
       _extraction_timestamp, _extraction_date, _market
FROM (
    SELECT *, if(resource = 'tracks', entry ->> '$.album.release_date', entry ->> 'release_date') AS released
    FROM records_read
)
WHERE resource IN ('albums', 'artists', 'tracks', 'playlists') AND NOT is_broken
