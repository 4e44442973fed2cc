-- The size and the check results of each silver and gold table.
-- uses: quality_report, gold_album_trends, gold_release_patterns, gold_track_streams
SELECT table_name, row_count, count(check_name) AS check_count, count(*) FILTER (NOT passed) AS failed_checks
FROM (
    SELECT 'silver_artists' AS table_name, count(*) AS row_count FROM silver_artists
    UNION ALL SELECT 'silver_albums', count(*) FROM silver_albums
    UNION ALL SELECT 'silver_tracks', count(*) FROM silver_tracks
    UNION ALL SELECT 'silver_playlists', count(*) FROM silver_playlists
    UNION ALL SELECT 'gold_top_artists', count(*) FROM gold_top_artists
    UNION ALL SELECT 'gold_album_trends', count(*) FROM gold_album_trends
    UNION ALL SELECT 'gold_release_patterns', count(*) FROM gold_release_patterns
    UNION ALL SELECT 'gold_playlist_insights', count(*) FROM gold_playlist_insights
    UNION ALL SELECT 'gold_track_streams', count(*) FROM gold_track_streams
)
LEFT JOIN quality_report USING (table_name)
GROUP BY 1, 2
