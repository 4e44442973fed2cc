-- The unbroken stays of each track in a country's weekly chart.
-- uses: weekly_positions
SELECT country, track_id, min(chart_date) AS first_date, max(chart_date) AS last_date, count(*) AS chart_count,
       min(rank) AS best_rank, sum(streams)::BIGINT AS streams, last_date = latest_chart AS is_current
FROM (
    SELECT *, chart_no - row_number() OVER (PARTITION BY country, track_id ORDER BY chart_date) AS run,
           max(chart_date) OVER (PARTITION BY country) AS latest_chart
    FROM weekly_positions
)
GROUP BY country, track_id, run, latest_chart
