-- The trigram set of every user name, playlist name, description and search text.
SELECT text, list_distinct(flatten([
           [substr('  ' || word || ' ', start, 3) FOR start IN range(1, length(word) + 2)]
           FOR word IN regexp_extract_all(lower(text), '[\p{L}\p{N}]+')])) AS grams
FROM (
    SELECT user_name AS text FROM accounts
    UNION SELECT unnest([name, coalesce(description, '')]) FROM playlists
    UNION SELECT body FROM user_actions WHERE kind IN ('find_user', 'find_playlist'))
