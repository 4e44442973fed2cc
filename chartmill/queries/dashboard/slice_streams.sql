-- The weekly lines of the home markets in early 2026.
-- uses: gold_track_streams
SELECT chart_date, country, rank, track_id, track_name, artist_name, streams, cumulative_streams,
       pct_monthly_streams, week(chart_date) AS week_no, if(rank <= 10, 'Top 10', '11-200') AS top_10
FROM gold_track_streams
WHERE country IN ('FR', 'BE', 'CH', 'GLOBAL') AND chart_type = 'weekly'
  AND chart_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-09'
