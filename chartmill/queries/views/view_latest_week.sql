-- The lines of the latest chart date.
-- uses: view_streams
SELECT chart_date, country, rank, track_name, artist_names, streams, peak_rank, weeks_on_chart, rank_bucket
FROM view_streams
WHERE chart_date = (SELECT max(chart_date) FROM chart_entries)
