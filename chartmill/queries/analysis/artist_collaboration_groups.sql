-- Each credited artist's partners, and the group that chains of partners form.
-- uses: track_credits
WITH RECURSIVE partners AS (
    SELECT DISTINCT one.artist_id, other.artist_id AS partner
    FROM track_credits AS one JOIN track_credits AS other USING (track_id)
), reach(origin, artist_id) AS (
    SELECT artist_id, artist_id FROM partners GROUP BY artist_id HAVING artist_id = min(partner)
    UNION
    SELECT origin, partner FROM reach JOIN partners USING (artist_id) WHERE partner > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT artist_id, count(*) - 1 AS partner_count FROM partners GROUP BY 1)
JOIN (SELECT artist_id, min(origin) AS group_id FROM reach GROUP BY 1) USING (artist_id)
