-- The periods in which a playlist kept its name, flags, size and owner.
-- uses: playlist_versions
SELECT id, row_number() OVER in_time AS version_no, name, is_public, is_collaborative, track_count, owner_id,
       extraction_timestamp AS valid_from, lead(extraction_timestamp) OVER in_time AS valid_to
FROM (
    SELECT *, json_array(name, is_public, is_collaborative, track_count, owner_id)::VARCHAR AS tracked
    FROM playlist_versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY extraction_timestamp)
)
WINDOW in_time AS (PARTITION BY id ORDER BY extraction_timestamp)
