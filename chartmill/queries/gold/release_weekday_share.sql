-- Each weekday's share of a year's exactly dated releases.
-- uses: gold_release_patterns
SELECT *, ((20000 * releases_count // sum(releases_count) OVER (PARTITION BY release_year) + 1) // 2) / 100
           AS pct_of_year
FROM (
    SELECT release_year, release_dow, release_day_name, sum(releases_count)::BIGINT AS releases_count
    FROM gold_release_patterns
    GROUP BY 1, 2, 3
)
