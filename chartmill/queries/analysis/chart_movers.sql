-- Each weekly chart against the one before.
-- uses: weekly_positions
SELECT country, chart_date, track_id, rank, last_rank,
       CASE WHEN rank IS NULL THEN 'exit' WHEN chart_no = min(chart_no) OVER (PARTITION BY country, track_id)
            THEN 'new' WHEN last_rank IS NULL THEN 'reentry' WHEN rank < last_rank THEN 'up'
            WHEN rank > last_rank THEN 'down' ELSE 'same' END AS move
FROM (
    SELECT * FROM (SELECT country, chart_no, track_id, rank FROM weekly_positions)
    FULL JOIN (SELECT country, chart_no + 1 AS chart_no, track_id, rank AS last_rank FROM weekly_positions)
    USING (country, chart_no, track_id)
)
JOIN (SELECT DISTINCT country, chart_no, chart_date FROM weekly_positions) USING (country, chart_no)
