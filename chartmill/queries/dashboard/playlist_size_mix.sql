-- Playlists per size bucket.
-- uses: gold_playlist_insights
SELECT size_bucket, sum(playlist_count)::BIGINT AS playlist_count, avg(pct_of_total) AS avg_pct_of_total
FROM gold_playlist_insights GROUP BY 1
