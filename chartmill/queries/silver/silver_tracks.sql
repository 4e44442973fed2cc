-- The newest named version of each track.
-- uses: track_versions
SELECT DISTINCT * EXCLUDE (age, uploaded) FROM track_versions WHERE age = 1
