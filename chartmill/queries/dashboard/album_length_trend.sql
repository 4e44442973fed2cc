-- The mean length of full albums per release month.
-- uses: gold_album_trends
SELECT year_month, avg(avg_tracks_per_album) AS avg_tracks_per_album
FROM gold_album_trends WHERE album_type = 'album' GROUP BY 1
