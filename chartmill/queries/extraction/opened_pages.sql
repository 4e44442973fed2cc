-- Each saved page once, with its entries and its link to the next page.
SELECT * EXCLUDE (body, document, envelope), status >= 400 OR document IS NULL AS has_failed,
       coalesce(envelope ->> 'next', '') AS next_link,
       if(resource = 'artist_enriched', json_extract(envelope, '$.artists[*]'), json_extract(envelope, '$.items[*]'))
           AS entries
FROM (
    SELECT *, coalesce(json_extract(document, resource), document) AS envelope
    FROM (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
          FROM (SELECT DISTINCT * FROM api_pages))
)
