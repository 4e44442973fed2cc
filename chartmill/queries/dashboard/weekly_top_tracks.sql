-- The 20 best ranked lines of the latest chart date.
-- uses: gold_track_streams
SELECT row_number() OVER (ORDER BY rank, track_name, artist_names, country) AS position, rank, track_name,
       artist_names, country, sum(streams)::BIGINT AS streams, max(weeks_on_chart) AS weeks_on_chart,
       min(peak_rank) AS peak_rank
FROM gold_track_streams
WHERE chart_date = (SELECT max(chart_date) FROM chart_entries)
GROUP BY rank, track_name, artist_names, country
QUALIFY position <= 20
