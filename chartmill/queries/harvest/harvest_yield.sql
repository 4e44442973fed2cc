-- Records, distinct ids and new ids per entity and extraction day.
SELECT *, (sum(new_ids) OVER (PARTITION BY entity ORDER BY extraction_date))::BIGINT AS known_ids
FROM (
    SELECT entity, _extraction_date AS extraction_date, count(*) AS record_count,
           count(*) FILTER (NOT is_valid) AS dropped_count, count(DISTINCT id) FILTER (is_valid) AS distinct_ids,
           count(DISTINCT id) FILTER (is_valid AND first_seen = _extraction_date) AS new_ids
    FROM (
        SELECT *, id IS NOT NULL AND name IS NOT NULL AS is_valid,
               min(_extraction_date) FILTER (name IS NOT NULL) OVER (PARTITION BY entity, id) AS first_seen
        FROM (
            SELECT 'artists' AS entity, id, name, _extraction_date FROM bronze_artists
            UNION ALL SELECT 'albums', id, name, _extraction_date FROM bronze_albums
            UNION ALL SELECT 'albums', id, name, _extraction_date FROM bronze_artist_albums
            UNION ALL SELECT 'tracks', id, name, _extraction_date FROM bronze_tracks
            UNION ALL SELECT 'tracks', id, name, _extraction_date FROM bronze_album_tracks
            UNION ALL SELECT 'playlists', id, name, _extraction_date FROM bronze_playlists
        )
    )
    GROUP BY 1, 2
)
