-- uses: search_trigrams, similar_users
WITH compared AS (
    SELECT action_id, a.user_id AS searcher_id, u.user_id, user_name,
           len(list_intersect(q.grams, n.grams)) / greatest(list_unique(q.grams || n.grams), 1) AS similarity
    FROM user_actions a JOIN search_trigrams q ON q.text = body, accounts u JOIN search_trigrams n ON n.text = user_name
    WHERE kind = 'find_user'
)
SELECT action_id, row_number() OVER (PARTITION BY action_id ORDER BY c.similarity DESC, user_name)::INT AS rank,
       c.user_id, user_name, c.similarity, taste.similarity AS taste_similarity
FROM compared c LEFT JOIN similar_users taste ON taste.user_id = searcher_id AND other_user_id = c.user_id
WHERE c.similarity >= 0.3
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY c.similarity DESC, user_name) <= 100
