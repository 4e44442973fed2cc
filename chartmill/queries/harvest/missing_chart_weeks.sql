-- The weekly charts that a country lacks since its first.
WITH loaded AS (SELECT DISTINCT country, chart_date FROM chart_entries WHERE lower(chart_type) = 'weekly')
SELECT country, day AS chart_date, max(loaded.chart_date) FILTER (loaded.chart_date < day) AS last_loaded_date,
       max(loaded.chart_date) < day AS is_trailing
FROM (SELECT *, min(chart_date) OVER (PARTITION BY country) AS first_date FROM loaded) AS loaded
JOIN (SELECT DISTINCT chart_date AS day FROM loaded) ON day > first_date
GROUP BY country, day
HAVING NOT bool_or(loaded.chart_date = day)
