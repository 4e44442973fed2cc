-- Each track's record per kind of chart and country, and its lead over the other kind.
-- uses: delivered_lines
WITH records AS (
    SELECT if(file_name ILIKE 'v%', 'viral', 'regional') AS chart_kind, country, track_id, count(*) AS chart_rows,
           min(chart_date) AS first_date, max(chart_date) AS last_date, min(rank) AS best_rank,
           sum(streams)::BIGINT AS streams
    FROM delivered_lines WHERE track_id <> '' GROUP BY 1, 2, 3
)
SELECT own.*, other.first_date - own.first_date AS lead_days
FROM records own LEFT JOIN records other
  ON other.country = own.country AND other.track_id = own.track_id AND other.chart_kind <> own.chart_kind
