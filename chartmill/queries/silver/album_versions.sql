-- Every named version of each album, cleaned, with its rank among the versions of that album.
SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY extraction_timestamp DESC, name, album_type, total_tracks, release_date, release_date_precision,
             primary_artist_id, primary_artist_name, artist_count, web_url, image_url, extraction_date) AS age
FROM (
    SELECT id, regexp_replace(name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name, album_type, total_tracks,
           try_cast(CASE WHEN release_date LIKE '0000%' THEN NULL
               WHEN release_date SIMILAR TO '\d{4}' THEN release_date || '-01-01'
               WHEN release_date SIMILAR TO '\d{4}-\d\d' THEN release_date || '-01'
               WHEN release_date SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN release_date
               END AS DATE) AS release_date,
           release_date_precision, artists[1].id AS primary_artist_id, artists[1].name AS primary_artist_name,
           coalesce(len(artists), 0) AS artist_count, external_urls.web AS web_url, images[1].url AS image_url,
           _extraction_date AS extraction_date, _extraction_timestamp AS extraction_timestamp, was_searched
    FROM (SELECT *, true AS was_searched FROM bronze_albums UNION ALL SELECT *, false FROM bronze_artist_albums)
    WHERE id IS NOT NULL AND name IS NOT NULL
)
