-- The chart record of each track per country.
-- uses: silver_tracks, silver_artists
SELECT track_id, country, track.name AS track_name, artist.name AS artist_name, count(*) AS chart_rows,
       sum(streams)::BIGINT AS cumulative_streams, min(chart_date) AS first_chart_date,
       max(chart_date) AS last_chart_date, min(rank) AS best_rank
FROM chart_entries
LEFT JOIN silver_tracks AS track ON track.id = track_id
LEFT JOIN silver_artists AS artist ON artist.id = track.primary_artist_id
GROUP BY 1, 2, 3, 4
