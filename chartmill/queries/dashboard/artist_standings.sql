-- The chart record of every artist name, ranked by streams.
-- uses: gold_track_streams
SELECT row_number() OVER (ORDER BY sum(streams) DESC NULLS LAST, artist_name) AS position, artist_name,
       sum(streams)::BIGINT AS streams, count(DISTINCT track_id) AS charted_tracks,
       max(weeks_on_chart) AS max_weeks_on_chart, min(peak_rank) AS best_peak_rank
FROM gold_track_streams
GROUP BY artist_name
