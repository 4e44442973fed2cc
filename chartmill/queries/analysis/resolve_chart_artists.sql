-- The artist with the longest name that starts the credits of an unmatched chart line.
-- uses: gold_track_streams, silver_artists
SELECT artist_names, chart_rows, count(id) AS candidates, if(candidates = 1, min(id), NULL) AS artist_id,
       if(candidates = 1, min(name), NULL) AS artist_name
FROM (
    SELECT artist_names, chart_rows, id, name
    FROM (SELECT artist_names, count(*) AS chart_rows FROM gold_track_streams
          WHERE artist_name IS NULL AND artist_names <> '' GROUP BY 1)
    LEFT JOIN (SELECT * FROM silver_artists WHERE name <> '')
      ON starts_with(lower(artist_names) || ', ', lower(name) || ', ')
    QUALIFY rank() OVER (PARTITION BY artist_names ORDER BY length(name) DESC) = 1
)
GROUP BY 1, 2
