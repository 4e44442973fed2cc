-- The enriched chart lines with their display fields.
-- uses: gold_track_streams
SELECT *, strftime(chart_date, '%b %Y') AS month_label,
       sign(streams) * ((200::HUGEINT * abs(streams) // 1000000 + 1) // 2) / 100 AS streams_m,
       CASE WHEN rank = 1 THEN '#1' WHEN rank <= 3 THEN 'Top 3' WHEN rank <= 10 THEN 'Top 10'
            WHEN rank <= 50 THEN 'Top 50' ELSE 'Top 200' END AS rank_bucket
FROM gold_track_streams
