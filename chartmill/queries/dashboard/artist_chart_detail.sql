-- The chart record of the 20 most streamed artist names.
-- uses: artist_standings
SELECT * FROM artist_standings WHERE position <= 20
