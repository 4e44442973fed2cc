-- The headline figures of the playlists.
-- uses: gold_playlist_insights
SELECT sum(playlist_count)::BIGINT AS total_playlists,
       100 * sum(if(is_public, playlist_count, 0)) / total_playlists AS pct_public,
       quantile_cont(median_tracks, 0.5) AS median_size
FROM gold_playlist_insights
