-- The 15 artist names with the most streams.
-- uses: artist_standings
SELECT position, artist_name, streams FROM artist_standings WHERE position <= 15
