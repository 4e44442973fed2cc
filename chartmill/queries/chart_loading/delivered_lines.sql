-- The typed lines of all accepted deliveries.
-- uses: read_chart_csv, chart_file_manifest
WITH trimmed AS (
    SELECT file_id,
           regexp_replace(COLUMNS('^(uri|artist_names|track_name|source)$'),
                          '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS "\0",
           try_cast(regexp_extract(replace(COLUMNS('^(.*rank|weeks_on_chart|streams)$'), ',', ''),
                                   '^[\t-\r\x{85}\pZ]*([+-]?[0-9]+)[\t-\r\x{85}\pZ]*$', 1) AS BIGINT) AS "\0"
    FROM read_chart_csv
)
SELECT file_id, file_name, chart_date, country, chart_type, rank, uri AS track_uri,
       regexp_extract(uri, '[^:]*$') AS track_id, track_name, artist_names, streams, peak_rank, previous_rank,
       weeks_on_chart, source
FROM trimmed JOIN chart_file_manifest USING (file_id)
