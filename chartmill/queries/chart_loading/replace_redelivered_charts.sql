-- The lines of the newest delivery of each file name.
-- uses: delivered_lines
SELECT * FROM delivered_lines
WHERE file_id IN (SELECT first(file_id ORDER BY arrived_at DESC, file_id DESC) FROM chart_files GROUP BY file_name)
