-- The first 100 artists by name.
-- uses: silver_artists
SELECT row_number() OVER (ORDER BY name, id) AS position, id, name FROM silver_artists QUALIFY position <= 100
