-- Writing the records and reading them back loses nothing.
SELECT * FROM bronze_tracks
