-- Every track and country, ranked by streams in pages of 25.
-- uses: gold_track_streams
SELECT position, (position + 24) // 25 AS page_no, * EXCLUDE (position)
FROM (
    SELECT row_number() OVER (ORDER BY sum(streams) DESC NULLS LAST, track_name, artist_names, country) AS position,
           track_name, artist_names, country, sum(streams)::BIGINT AS streams, min(rank) AS best_rank,
           min(peak_rank) AS best_peak_rank, max(weeks_on_chart) AS max_weeks_on_chart,
           avg(duration_min) AS avg_duration_min,
           if(count(explicit) > 0, count(*) FILTER (explicit) > count(*) FILTER (NOT explicit), NULL) AS explicit
    FROM gold_track_streams
    GROUP BY track_name, artist_names, country
)
