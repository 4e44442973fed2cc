-- The status of each request once all pages have arrived.
-- uses: api_request_outcomes
SELECT * FROM api_request_outcomes
