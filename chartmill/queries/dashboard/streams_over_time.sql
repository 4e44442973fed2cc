-- Streams per chart date, by country and overall.
SELECT chart_date, country, sum(streams)::BIGINT AS streams FROM chart_entries GROUP BY chart_date, ROLLUP (country)
