-- All artist names, ranked by their number of releases.
-- uses: gold_album_trends
SELECT row_number() OVER (ORDER BY sum(album_count) DESC, primary_artist_name) AS position, primary_artist_name,
       sum(album_count)::BIGINT AS album_count, avg(avg_tracks_per_album) AS avg_tracks_per_album,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM gold_album_trends
GROUP BY primary_artist_name
