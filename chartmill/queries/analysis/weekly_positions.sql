-- One row per country, weekly chart and track, with the chart's number in that country.
SELECT country, chart_date, track_id, min(rank) AS rank, max(streams) AS streams,
       dense_rank() OVER (PARTITION BY country ORDER BY chart_date) AS chart_no
FROM chart_entries
WHERE lower(chart_type) = 'weekly' AND track_id <> '' AND rank IS NOT NULL AND streams IS NOT NULL
GROUP BY 1, 2, 3
