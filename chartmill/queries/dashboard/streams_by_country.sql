-- Streams and chart dates per country.
SELECT country, sum(streams)::BIGINT AS streams, count(DISTINCT chart_date) AS chart_dates
FROM chart_entries GROUP BY 1
