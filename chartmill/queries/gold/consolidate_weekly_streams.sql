-- One figure per country, week and track: the weekly chart's, or else the sum of the daily ones.
SELECT country, chart_date - ((isodow(chart_date) + 3) % 7)::INTEGER AS week_start, track_id,
       arg_max(streams, chart_date) FILTER (frequency = 'weekly') AS weekly_streams,
       count(*) FILTER (frequency = 'daily') AS daily_days,
       (sum(streams) FILTER (frequency = 'daily'))::BIGINT AS daily_streams,
       coalesce(weekly_streams, daily_streams) AS streams
FROM (
    SELECT country, track_id, chart_date, lower(chart_type) AS frequency, streams
    FROM chart_entries
    WHERE track_id <> '' AND streams IS NOT NULL AND lower(chart_type) IN ('weekly', 'daily')
    QUALIFY row_number() OVER (
        PARTITION BY country, track_id, chart_date, lower(chart_type) ORDER BY loaded_at DESC, streams DESC
    ) = 1
)
GROUP BY 1, 2, 3
