-- Release patterns without the artist id.
-- uses: gold_release_patterns
SELECT * EXCLUDE (primary_artist_id) FROM gold_release_patterns
