-- The broken requests, with the page to fetch again and the saved records that were not landed.
-- uses: opened_pages, api_request_outcomes
SELECT resource, request_id, outcome, pages_read AS retry_page, min(parent_id) AS parent_id,
       coalesce(sum(len([1 FOR entry IN entries IF len(json_keys(entry)) > 0])) FILTER (
           resource NOT IN ('artist_albums', 'album_tracks') OR page_no NOT BETWEEN 0 AND pages_read - 1
       ), 0)::BIGINT AS records_held_back
FROM opened_pages JOIN api_request_outcomes USING (resource, request_id)
WHERE outcome IN ('failed', 'missing')
GROUP BY 1, 2, 3, 4
