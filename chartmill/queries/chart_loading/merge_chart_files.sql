-- The delivered lines that the chart table lacks.
-- uses: load_chart_files
SELECT * FROM load_chart_files EXCEPT SELECT * EXCLUDE (loaded_at) FROM chart_entries
