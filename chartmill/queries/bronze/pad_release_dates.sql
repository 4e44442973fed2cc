-- Each bronze release date, before and after padding.
SELECT *, CASE WHEN release_date SIMILAR TO '\d+' THEN release_date || '-01-01'
               WHEN release_date SIMILAR TO '[^-]*-\d+' THEN release_date || '-01'
               ELSE release_date END AS padded_date
FROM (
    SELECT 'albums' AS resource, id, release_date FROM bronze_albums
    UNION ALL SELECT 'artist_albums', id, release_date FROM bronze_artist_albums
    UNION ALL SELECT 'tracks', id, album.release_date FROM bronze_tracks
    UNION ALL SELECT 'album_tracks', id, album.release_date FROM bronze_album_tracks
)
