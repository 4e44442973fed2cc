-- The newest named version of each album.
-- uses: album_versions
SELECT * EXCLUDE (age, was_searched) FROM album_versions WHERE age = 1
