-- The headline figures of the charts.
SELECT sum(streams)::BIGINT AS total_streams, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT country) AS countries, count(DISTINCT chart_date) AS chart_dates
FROM chart_entries
