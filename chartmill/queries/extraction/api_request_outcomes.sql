-- Follow each request from page 0 until a stop rule applies.
-- uses: opened_pages
WITH RECURSIVE pages AS (
    SELECT resource, request_id, page_no,
           coalesce(len([1 FOR entry IN entries IF len(json_keys(entry)) > 0]), 0) AS records,
           CASE WHEN has_failed THEN 'failed'
                WHEN resource = 'artist_enriched'
                THEN if(page_no = max(page_no) OVER (PARTITION BY resource, request_id), 'last', NULL)
                WHEN coalesce(len(entries), 0) = 0 THEN 'empty'
                WHEN next_link = '' THEN 'last'
                WHEN resource IN ('albums', 'artists', 'tracks', 'playlists') AND page_no = 9 THEN 'cap'
           END AS ending
    FROM opened_pages
), walk(resource, request_id, outcome, pages_read, record_count) AS (
    SELECT DISTINCT resource, request_id, NULL::VARCHAR, 0::BIGINT, 0::BIGINT FROM pages
    UNION ALL
    SELECT walk.resource, walk.request_id, if(page_no IS NULL, 'missing', ending) AS verdict,
           pages_read + if(verdict IN ('missing', 'failed', 'empty'), 0, 1),
           record_count + if(verdict IN ('missing', 'failed', 'empty'), 0, records)
    FROM walk
    LEFT JOIN pages ON pages.resource = walk.resource AND pages.request_id = walk.request_id AND page_no = pages_read
    WHERE outcome IS NULL
)
SELECT * FROM walk WHERE outcome IS NOT NULL
