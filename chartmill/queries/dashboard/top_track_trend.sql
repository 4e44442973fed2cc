-- The streams per chart date of the tracks in top-5 lines.
-- uses: gold_track_streams
SELECT chart_date, track_name, sum(streams)::BIGINT AS streams FROM gold_track_streams WHERE rank <= 5 GROUP BY 1, 2
