-- The track table, with what the uploads from March 2026 on did to each row.
-- uses: silver_tracks, track_versions
SELECT silver_tracks.*,
       CASE WHEN old_age IS NULL THEN 'inserted' WHEN old_age = 1 THEN 'unchanged' ELSE 'updated' END AS action
FROM silver_tracks
LEFT JOIN (SELECT id, min(age) AS old_age FROM track_versions WHERE uploaded < [2026, 3, 1] GROUP BY id) USING (id)
