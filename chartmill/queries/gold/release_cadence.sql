-- How often each artist releases.
-- uses: silver_albums
SELECT primary_artist_id, count(*) AS total_releases, min(release_date) AS first_release,
       max(release_date) AS last_release, last_release - first_release AS active_days,
       round(active_days / nullif(total_releases - 1, 0)) AS avg_days_between_releases
FROM silver_albums
WHERE release_date IS NOT NULL AND release_date_precision = 'day'
GROUP BY 1
