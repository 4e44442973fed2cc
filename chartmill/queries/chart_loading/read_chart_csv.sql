-- The records of the accepted chart files, bound by each file's header.
-- uses: chart_file_manifest
WITH texts AS (
    SELECT file_id, regexp_replace(regexp_replace(content, '^\x{feff}', ''), '(?m)^#.*\n?', '', 'g') AS text
    FROM chart_files WHERE file_id IN (SELECT file_id FROM chart_file_manifest WHERE status = 'accepted')
), files AS (
    SELECT file_id, [
        [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(rtrim(line, chr(13)) || ',', '((?:"[^"]*"|[^",])*),', 1)]
        FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^"\n])+') IF line <> chr(13)] AS records
    FROM texts
), records AS (
    SELECT file_id, list_reverse(header) AS names, list_reverse(list_resize(line, len(header))) AS cells
    FROM (SELECT file_id, records[1] AS header, unnest(records[2:]) AS line FROM files)
)
SELECT file_id,
       coalesce(cells[list_position(names, 'rank')], '') AS rank,
       coalesce(cells[list_position(names, 'uri')], '') AS uri,
       coalesce(cells[list_position(names, 'artist_names')], '') AS artist_names,
       coalesce(cells[list_position(names, 'track_name')], '') AS track_name,
       coalesce(cells[list_position(names, 'source')], '') AS source,
       coalesce(cells[list_position(names, 'peak_rank')], '') AS peak_rank,
       coalesce(cells[list_position(names, 'previous_rank')], '') AS previous_rank,
       coalesce(cells[list_position(names, 'weeks_on_chart')], '') AS weeks_on_chart,
       coalesce(cells[list_position(names, 'streams')], '') AS streams
FROM records
