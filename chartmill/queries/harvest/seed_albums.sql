-- The 200 newest albums.
-- uses: silver_albums
SELECT row_number() OVER (ORDER BY release_date DESC NULLS LAST, id) AS position, id, name, release_date,
       album_type, primary_artist_id, primary_artist_name
FROM silver_albums
QUALIFY position <= 200
