-- Chart streams for every credited artist.
-- uses: track_credits, silver_artists
SELECT artist_id, name AS artist_name, count(*) AS charted_tracks, sum(plays)::BIGINT AS streams,
       sum(plays / credit_count) AS split_streams
FROM (SELECT *, count(*) OVER (PARTITION BY track_id) AS credit_count FROM track_credits)
JOIN (SELECT track_id, coalesce(sum(streams), 0) AS plays FROM chart_entries GROUP BY 1) USING (track_id)
LEFT JOIN silver_artists ON id = artist_id
GROUP BY 1, 2
