-- Playlist segments by size, visibility and collaboration.
-- uses: sized_playlists
SELECT size_bucket, is_public, is_collaborative, count(*) AS playlist_count,
       sign(sum(track_count)) * ((20::HUGEINT * abs(sum(track_count)) // count(*) + 1) // 2) / 10 AS avg_tracks,
       max(track_count) AS max_tracks, min(track_count) AS min_tracks,
       quantile_disc(track_count, 0.5) AS median_tracks, count(DISTINCT owner_id) AS unique_owners,
       first(owner_name ORDER BY track_count DESC, id) AS top_owner_by_tracks,
       sign(count(*)) * ((20000::HUGEINT * abs(count(*)) // sum(count(*)) OVER () + 1) // 2) / 100 AS pct_of_total
FROM sized_playlists
GROUP BY 1, 2, 3
