-- Releases per month, album type and artist from 2000 to 2026.
-- uses: silver_albums
SELECT * EXCLUDE (year_total),
       (sum(album_count) OVER (
            PARTITION BY release_year ORDER BY release_month, album_type, primary_artist_id, primary_artist_name
            ROWS UNBOUNDED PRECEDING))::BIGINT AS cumulative_albums_in_year,
       sign(album_count) * ((20000::HUGEINT * abs(album_count) // year_total + 1) // 2) / 100 AS pct_of_year_by_type
FROM (
    SELECT year(release_date) AS release_year, month(release_date) AS release_month,
           strftime(release_date, '%Y-%m') AS year_month, album_type, primary_artist_id, primary_artist_name,
           count(*) AS album_count,
           sign(sum(total_tracks))
               * ((20::HUGEINT * abs(sum(total_tracks)) // nullif(count(total_tracks), 0) + 1) // 2) / 10
               AS avg_tracks_per_album,
           max(total_tracks) AS max_tracks, min(total_tracks) AS min_tracks,
           sum(count(*)) OVER (PARTITION BY release_year) AS year_total
    FROM silver_albums
    WHERE year(release_date) BETWEEN 2000 AND 2026
    GROUP BY 1, 2, 3, 4, 5, 6
)
