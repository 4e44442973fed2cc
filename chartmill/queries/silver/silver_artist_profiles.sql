-- The newest named profile of each artist, with cleaned genres.
SELECT * FROM (
    SELECT id, regexp_replace(name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name,
           popularity, followers.total AS followers,
           list_sort(list_filter(list_distinct([
               lower(regexp_replace(genre, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) FOR genre IN genres
           ]), lambda genre: genre <> '')) AS genres,
           _extraction_date AS extraction_date, _extraction_timestamp AS extraction_timestamp
    FROM bronze_artist_enriched
    WHERE id IS NOT NULL AND name IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY extraction_timestamp DESC, name, popularity, followers, genres, extraction_date) = 1
