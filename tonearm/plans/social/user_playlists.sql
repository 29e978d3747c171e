WITH members AS (
    SELECT creator_id AS user_id, 'creator' AS relation, playlist_id FROM playlists
    UNION SELECT created_for_id, 'created_for', playlist_id FROM playlists
    UNION SELECT user_id, 'collaborator', playlist_id
        FROM playlists JOIN accounts ON list_contains(collaborators, user_name)
)
SELECT user_id, relation, p.playlist_id, row_number() OVER (shelf ORDER BY p.created DESC, p.playlist_id DESC)::INT
    AS rank,
       p.name, p.is_public, origin.playlist_mbid AS copied_from_mbid,
       coalesce([id FOR id IN p.recording_mbids IF id IS NOT NULL], []) AS recording_mbids,
       count(*) OVER shelf AS total_count, count(*) FILTER (p.is_public) OVER shelf AS public_count
FROM members SEMI JOIN accounts USING (user_id) JOIN playlists p USING (playlist_id)
LEFT JOIN playlists origin ON origin.playlist_id = p.copied_from_id
WINDOW shelf AS (PARTITION BY user_id, relation)
