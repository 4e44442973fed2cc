-- What each delivered file added to the chart table.
-- uses: chart_file_manifest, delivered_lines
SELECT file_id, file_name,
       CASE WHEN status <> 'accepted' THEN status WHEN lines > 0 THEN 'loaded' ELSE 'no_rows' END AS status,
       CASE WHEN chart_date IS NULL THEN NULL WHEN file_name ILIKE 'v%' THEN 'viral' ELSE 'regional' END AS chart_kind,
       country, chart_type, chart_date, coalesce(lines, 0) AS rows_loaded
FROM chart_file_manifest LEFT JOIN (SELECT file_id, count(*) AS lines FROM delivered_lines GROUP BY 1) USING (file_id)
