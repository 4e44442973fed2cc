-- The album table once all records have arrived.
-- uses: silver_albums
SELECT * FROM silver_albums
