-- The rows that loading all deliveries appends.
-- uses: delivered_lines
SELECT * EXCLUDE (file_id, file_name) FROM delivered_lines
