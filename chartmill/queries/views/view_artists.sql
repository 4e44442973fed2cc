-- Artist activity with the share of explicit tracks.
-- uses: gold_top_artists
SELECT *, ((2000 * explicit_track_count // nullif(total_tracks, 0) + 1) // 2) / 10 AS pct_explicit
FROM gold_top_artists
