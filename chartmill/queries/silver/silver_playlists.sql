-- The newest named version of each playlist.
-- uses: playlist_versions
SELECT * FROM playlist_versions QUALIFY extraction_timestamp = max(extraction_timestamp) OVER (PARTITION BY id)
