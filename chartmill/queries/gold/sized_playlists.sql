-- The playlists of known size, with their size label.
-- uses: silver_playlists
SELECT *, CASE WHEN track_count < 10 THEN 'micro (< 10)' WHEN track_count < 50 THEN 'small (10-49)'
               WHEN track_count < 200 THEN 'medium (50-199)' WHEN track_count < 1000 THEN 'large (200-999)'
               ELSE 'mega (1000+)' END AS size_bucket
FROM silver_playlists
WHERE track_count IS NOT NULL
