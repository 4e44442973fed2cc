-- Exactly dated releases by month, weekday, album type and artist.
-- uses: silver_albums, release_cadence
SELECT releases.* EXCLUDE (year_total, friday_releases),
       sign(releases_count) * ((20000::HUGEINT * abs(releases_count) // year_total + 1) // 2) / 100 AS pct_of_year,
       friday_releases, 100 * friday_releases / releases_count AS pct_friday, avg_days_between_releases,
       total_releases AS artist_total_releases
FROM (
    SELECT year(release_date) AS release_year, quarter(release_date) AS release_quarter,
           month(release_date) AS release_month, monthname(release_date) AS release_month_name,
           dayofweek(release_date) + 1 AS release_dow, dayname(release_date) AS release_day_name, album_type,
           primary_artist_id, primary_artist_name, count(*) AS releases_count,
           count(*) FILTER (dayname(release_date) = 'Friday') AS friday_releases,
           sum(count(*)) OVER (PARTITION BY release_year) AS year_total
    FROM silver_albums
    WHERE release_date IS NOT NULL AND release_date_precision = 'day'
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
) AS releases
LEFT JOIN release_cadence USING (primary_artist_id)
