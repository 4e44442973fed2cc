-- Every chart line with catalog data, cumulative streams and its share of the country's month.
-- uses: silver_tracks, silver_artists
SELECT * EXCLUDE (month_total),
       (sum(streams) OVER (
            PARTITION BY track_id, country
            ORDER BY chart_date, chart_type, rank, streams, peak_rank, weeks_on_chart, track_name, artist_names
            ROWS UNBOUNDED PRECEDING))::BIGINT AS cumulative_streams,
       sign(streams * month_total) * ((2000000::HUGEINT * abs(streams) // nullif(abs(month_total), 0) + 1) // 2) / 10000
           AS pct_monthly_streams
FROM (
    SELECT chart_date, country, chart_type, year(chart_date) AS chart_year, month(chart_date) AS chart_month,
           strftime(chart_date, '%Y-%m') AS year_month, rank, peak_rank, weeks_on_chart, track_id,
           coalesce(track.name, line.track_name) AS track_name, artist_names, duration_min, explicit,
           album_release_date, artist.name AS artist_name, streams,
           sum(streams) OVER (PARTITION BY country, date_trunc('month', chart_date)) AS month_total
    FROM chart_entries AS line
    LEFT JOIN silver_tracks AS track ON track.id = line.track_id
    LEFT JOIN silver_artists AS artist ON artist.id = track.primary_artist_id
)
