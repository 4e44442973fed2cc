-- The headline figures for every combination of country, month and chart type.
SELECT country, year_month, chart_type, count(*) AS chart_rows, sum(streams)::BIGINT AS streams,
       count(DISTINCT track_id) AS unique_tracks, count(DISTINCT chart_date) AS chart_dates
FROM (SELECT *, strftime(chart_date, '%Y-%m') AS year_month FROM chart_entries)
GROUP BY CUBE (country, year_month, chart_type)
