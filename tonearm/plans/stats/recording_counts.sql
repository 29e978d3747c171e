-- Listens per range, user and recording, and whether the row may be shown.
-- uses: listens_by_range
WITH resolved AS (
    SELECT * REPLACE (
               nullif(recording_mbid, '') AS recording_mbid, nullif(release_mbid, '') AS release_mbid,
               nullif(release_name, '') AS release_name),
           sent_artists AS artist_mbids
    FROM listens_by_range
)
SELECT stats_range, user_id, min(recording_name) AS recording_name, recording_mbid, min(artist_name) AS artist_name,
       artist_mbids, min(release_name) AS release_name, release_mbid, count(*) AS listen_count,
       min(artist_name) <> '' AND [
           id FOR id IN artist_mbids || [recording_mbid, release_mbid]
           IF NOT regexp_full_match(replace(id, '-', ''), '(urn:uuid:)?[{]*[0-9a-fA-F]{32}[}]*')] = [] AS shown
FROM resolved
GROUP BY stats_range, user_id, lower(recording_name), lower(artist_name), lower(release_name), recording_mbid,
         release_mbid, artist_mbids
