-- Which delivered files are charts, judged by their names.
WITH parsed AS (
    SELECT file_id, file_name, regexp_extract(file_name,
        '^(?:regional|viral)-([a-z]+)-(weekly|daily)-(\d{4}-\d\d-\d\d)(?:--\d{4}-\d\d-\d\d)?\.csv',
        ['market', 'frequency', 'first_date'], 'i') AS parts
    FROM chart_files
)
SELECT file_id, file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv' WHEN parts.market = '' THEN 'bad_name'
            WHEN parts.first_date LIKE '0000%' OR try_cast(parts.first_date AS DATE) IS NULL THEN 'bad_date'
            ELSE 'accepted' END AS status,
       if(status = 'accepted', upper(parts.market), NULL) AS country,
       if(status = 'accepted', parts.frequency, NULL) AS chart_type,
       if(status = 'accepted', try_cast(parts.first_date AS DATE), NULL) AS chart_date
FROM parsed
