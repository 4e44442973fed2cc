-- The newest named version of each artist, with its tallest image.
SELECT * FROM (
    SELECT id, regexp_replace(name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name,
           external_urls.web AS web_url,
           (SELECT image.url FROM unnest(images) AS listed(image)
            ORDER BY image.height DESC NULLS LAST, image.url DESC NULLS LAST LIMIT 1) AS image_url,
           _extraction_date AS extraction_date, _extraction_timestamp AS extraction_timestamp
    FROM bronze_artists
    WHERE id IS NOT NULL AND name IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY extraction_timestamp DESC, name, web_url, image_url, extraction_date) = 1
