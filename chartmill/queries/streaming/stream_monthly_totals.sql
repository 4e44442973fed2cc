-- Distinct lines and their streams per country and month.
-- uses: dedupe_chart_entries
SELECT country, strftime(chart_date, '%Y-%m') AS year_month, count(*) AS chart_rows, sum(streams)::BIGINT AS streams
FROM dedupe_chart_entries GROUP BY 1, 2
