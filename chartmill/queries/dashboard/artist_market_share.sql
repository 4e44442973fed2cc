-- The artists' shares of all streams in at most ten slices.
-- uses: artist_standings
SELECT *, 100 * streams::DOUBLE / nullif(sum(streams) OVER (), 0) AS pct_streams
FROM (
    SELECT least(position, 10) AS position, if(is_rest, 'Autres', artist_name) AS artist_name, is_rest,
           sum(streams)::BIGINT AS streams
    FROM (SELECT *, position >= 10 AND count(*) OVER () > 10 AS is_rest FROM artist_standings)
    GROUP BY 1, 2, 3
)
