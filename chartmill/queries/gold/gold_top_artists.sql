-- The catalog activity of every artist.
-- uses: silver_artists, silver_tracks, silver_albums
SELECT id AS artist_id, name AS artist_name, web_url, image_url, coalesce(tracks, 0) AS total_tracks,
       sign(hundredths) * ((200::HUGEINT * abs(hundredths) // (100 * timed) + 1) // 2) / 100 AS avg_track_duration_min,
       coalesce(explicit_tracks, 0) AS explicit_track_count, coalesce(albums, 0) AS total_albums,
       first_album_date, latest_album_date, year(latest_album_date) - year(first_album_date) AS career_span_years
FROM silver_artists
LEFT JOIN (
    SELECT primary_artist_id AS id, count(*) AS tracks, count(*) FILTER (explicit) AS explicit_tracks,
           sum(round(duration_min * 100)::BIGINT) AS hundredths, nullif(count(duration_min), 0) AS timed
    FROM silver_tracks GROUP BY 1
) USING (id)
LEFT JOIN (
    SELECT primary_artist_id AS id, count(*) AS albums, min(release_date) AS first_album_date,
           max(release_date) AS latest_album_date
    FROM silver_albums GROUP BY 1
) USING (id)
