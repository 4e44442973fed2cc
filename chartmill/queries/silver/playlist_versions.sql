-- One cleaned version of each playlist per extraction timestamp.
SELECT * FROM (
    SELECT id, regexp_replace(name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name,
           regexp_replace(description, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS description,
           public AS is_public, collaborative AS is_collaborative, items.total AS track_count,
           owner.id AS owner_id, owner.display_name AS owner_name, images[1].url AS image_url,
           external_urls.web AS web_url, _extraction_date AS extraction_date,
           _extraction_timestamp AS extraction_timestamp
    FROM bronze_playlists
    WHERE id IS NOT NULL AND name IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id, extraction_timestamp
    ORDER BY name, description, is_public, is_collaborative, track_count, owner_id, owner_name, image_url,
             web_url, extraction_date) = 1
