-- uses: search_trigrams
WITH compared AS (
    SELECT action_id, p.playlist_id, name,
           len(list_intersect(q.grams, n.grams)) / greatest(list_unique(q.grams || n.grams), 1) AS name_similarity,
           len(list_intersect(q.grams, d.grams)) / greatest(list_unique(q.grams || d.grams), 1)
               AS description_similarity
    FROM user_actions JOIN search_trigrams q ON q.text = body LEFT JOIN accounts USING (user_id),
         playlists p JOIN search_trigrams n ON n.text = name
             JOIN search_trigrams d ON d.text = coalesce(description, '')
    WHERE kind = 'find_playlist'
      AND (is_public OR user_id IN (creator_id, created_for_id) OR list_contains(collaborators, user_name))
)
SELECT action_id, row_number() OVER (
           PARTITION BY action_id ORDER BY name_similarity DESC, description_similarity DESC, playlist_id)::INT AS rank,
       * EXCLUDE (action_id), count(*) OVER (PARTITION BY action_id) AS total_count
FROM compared WHERE greatest(name_similarity, description_similarity) > 0.1 QUALIFY rank <= 25
