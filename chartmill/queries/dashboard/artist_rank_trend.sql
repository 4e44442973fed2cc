-- The mean rank of each artist name per chart date, among top-10 lines.
-- uses: gold_track_streams
SELECT chart_date, artist_name, avg(rank) AS avg_rank FROM gold_track_streams WHERE rank <= 10 GROUP BY 1, 2
