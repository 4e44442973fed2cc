-- Every named version of each track, cleaned, with its rank among the versions of that track.
SELECT *, rank() OVER (
    PARTITION BY id
    ORDER BY extraction_timestamp DESC, name, duration_ms, explicit, track_number, disc_number, album_id,
             album_name, album_release_date, album_type, primary_artist_id, primary_artist_name, web_url,
             extraction_date) AS age
FROM (
    SELECT id, regexp_replace(name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name, duration_ms,
           sign(duration_ms) * ((200::HUGEINT * abs(duration_ms) // 60000 + 1) // 2) / 100 AS duration_min,
           explicit, track_number, disc_number, album.id AS album_id, album.name AS album_name,
           try_cast(CASE WHEN album.release_date LIKE '0000%' THEN NULL
               WHEN album.release_date SIMILAR TO '\d{4}' THEN album.release_date || '-01-01'
               WHEN album.release_date SIMILAR TO '\d{4}-\d\d' THEN album.release_date || '-01'
               WHEN album.release_date SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN album.release_date
               END AS DATE) AS album_release_date,
           album.album_type AS album_type, artists[1].id AS primary_artist_id,
           artists[1].name AS primary_artist_name, external_urls.web AS web_url,
           _extraction_date AS extraction_date, _extraction_timestamp AS extraction_timestamp,
           [year, month, day] AS uploaded
    FROM (SELECT * FROM bronze_tracks UNION ALL SELECT * FROM bronze_album_tracks)
    WHERE id IS NOT NULL AND name IS NOT NULL
)
