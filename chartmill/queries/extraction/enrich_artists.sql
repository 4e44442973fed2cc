-- The profiles of bronze artists from the unbroken lookup runs.
-- uses: records_read
SELECT request_id, page_no, item_no, entry ->> 'id' AS id, entry ->> 'name' AS name,
       (entry ->> 'popularity')::BIGINT AS popularity, (entry ->> '$.followers.total')::BIGINT AS followers_total,
       json_transform(json_extract(entry, 'genres'), '["VARCHAR"]') AS genres,
       _extraction_timestamp, _extraction_date, _market
FROM records_read
WHERE resource = 'artist_enriched' AND NOT is_broken AND (entry ->> 'id') IN (SELECT id FROM bronze_artists)
