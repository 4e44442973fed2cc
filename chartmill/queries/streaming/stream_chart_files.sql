-- The chart table once all deliveries have arrived.
-- uses: delivered_lines
SELECT * EXCLUDE (file_name) FROM delivered_lines
