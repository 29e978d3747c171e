-- Every play once for its own corpus and once pooled, for each of its recording, release and album.
-- uses: import_history_corpus
SELECT corpus, listener, artist_credit_mbids, unnest(['recording', 'release', 'release_group']) AS entity,
       unnest([recording_mbid, release_mbid, release_group_mbid]) AS mbid
FROM (
    SELECT unnest(['live', 'pooled']) AS corpus, 'live ' || user_id AS listener, artist_credit_mbids, release_mbid,
           recording_mbid
    FROM listens
    UNION ALL
    SELECT unnest(['history', 'pooled']), 'history ' || user_id, artist_credit_mbids, release_mbid, recording_mbid
    FROM import_history_corpus)
LEFT JOIN releases USING (release_mbid)
