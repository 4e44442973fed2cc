-- Album trends without the artist id.
-- uses: gold_album_trends
SELECT * EXCLUDE (primary_artist_id) FROM gold_album_trends
