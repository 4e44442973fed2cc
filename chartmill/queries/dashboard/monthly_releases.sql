-- Albums released per month and type.
-- uses: gold_album_trends
SELECT year_month, album_type, sum(album_count)::BIGINT AS album_count FROM gold_album_trends GROUP BY 1, 2
