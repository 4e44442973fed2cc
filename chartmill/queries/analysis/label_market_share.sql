-- Each record label's tracks, streams and share per country and month.
SELECT * EXCLUDE (month_total),
       sign(streams * month_total) * ((20000::HUGEINT * abs(streams) // nullif(abs(month_total), 0) + 1) // 2) / 100
           AS pct_monthly_streams
FROM (
    SELECT country, strftime(chart_date, '%Y-%m') AS year_month, nullif(source, '') AS label,
           count(DISTINCT track_id) AS charted_tracks, sum(streams)::BIGINT AS streams,
           sum(sum(streams)) OVER (PARTITION BY country, year_month) AS month_total
    FROM chart_entries
    GROUP BY 1, 2, 3
)
