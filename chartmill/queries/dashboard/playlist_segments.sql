-- The playlist segments in order of mean size.
-- uses: gold_playlist_insights
SELECT row_number() OVER (ORDER BY avg_tracks DESC, size_bucket, is_public, is_collaborative) AS position,
       size_bucket, is_public, is_collaborative, playlist_count, avg_tracks, median_tracks, unique_owners,
       pct_of_total
FROM gold_playlist_insights
