-- uses: requested_ids, feedback_entries, tag_percentiles
SELECT action_id, position, mbid AS recording_mbid,
       coalesce((SELECT score FROM current_feedback WHERE user_id = r.user_id AND recording_mbid = mbid), 0) AS score,
       (SELECT feedback FROM feedback_entries
        WHERE user_id = r.user_id AND recording_mbid = mbid AND feedback_kind = 'recommendation') AS rating,
       (SELECT coalesce(list(struct_pack(source, tag, votes, popularity_percent) ORDER BY source, tag), [])
        FROM tag_percentiles WHERE recording_mbid = mbid) AS tags
FROM requested_ids r WHERE entity = 'recording'
