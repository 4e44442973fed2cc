-- Playlist segments with their labels.
-- uses: gold_playlist_insights
SELECT *, if(is_public, 'Publique', 'Privée') AS visibilite,
       if(is_collaborative, 'Collaborative', 'Solo') AS type_edition
FROM gold_playlist_insights
