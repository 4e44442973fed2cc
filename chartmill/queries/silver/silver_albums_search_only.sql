-- The newest named version of each album that a search found.
-- uses: album_versions
SELECT * EXCLUDE (age, was_searched) FROM album_versions WHERE was_searched
QUALIFY age = min(age) OVER (PARTITION BY id)
