-- The least number of fan-outs from a seed artist to each artist.
-- uses: seed_artists
WITH RECURSIVE leads AS (
    SELECT DISTINCT source, target
    FROM (SELECT id AS album_id, unnest(artists).id AS source
          FROM (SELECT * FROM bronze_albums UNION ALL SELECT * FROM bronze_artist_albums) WHERE name IS NOT NULL)
    JOIN (SELECT album.id AS album_id, unnest(artists).id AS target
          FROM (SELECT * FROM bronze_tracks UNION ALL SELECT * FROM bronze_album_tracks)
          WHERE id IS NOT NULL AND name IS NOT NULL) USING (album_id)
    WHERE target IS NOT NULL
), waves(steps, frontier, seen) AS (
    SELECT 0::BIGINT, list(id), list(id) FROM seed_artists
    UNION ALL
    SELECT steps + 1, list(DISTINCT target), seen || list(DISTINCT target)
    FROM waves JOIN leads ON list_contains(frontier, source) AND NOT list_contains(seen, target)
    GROUP BY steps, seen
)
SELECT unnest(frontier) AS artist_id, steps AS rounds FROM waves
