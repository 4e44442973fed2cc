-- The periods in which an artist kept their name.
WITH sightings AS (
    SELECT id, _extraction_timestamp AS seen_at,
           min(regexp_replace(name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS name
    FROM bronze_artists
    WHERE id IS NOT NULL AND name IS NOT NULL
    GROUP BY 1, 2
)
SELECT id, row_number() OVER in_time AS version_no, name, seen_at AS valid_from, lead(seen_at) OVER in_time AS valid_to
FROM (SELECT * FROM sightings QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY id ORDER BY seen_at))
WINDOW in_time AS (PARTITION BY id ORDER BY seen_at)
