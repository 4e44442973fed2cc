-- The records on the pages that their requests read, with their stamps.
-- uses: opened_pages, api_request_outcomes
SELECT * FROM (
    SELECT resource, request_id, page_no, (generate_subscripts(entries, 1) - 1)::INTEGER AS item_no, parent_id,
           unnest(entries) AS entry, outcome IN ('failed', 'missing') AS is_broken,
           fetched_at AS _extraction_timestamp, make_timestamp(epoch_us(fetched_at))::DATE AS _extraction_date,
           market AS _market
    FROM opened_pages JOIN api_request_outcomes USING (resource, request_id)
    WHERE page_no >= 0 AND page_no < pages_read
)
WHERE len(json_keys(entry)) > 0
