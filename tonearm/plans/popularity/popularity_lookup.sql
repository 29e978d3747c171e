-- uses: requested_ids, popularity_datasets
SELECT action_id, position, entity, mbid, listen_count, user_count
FROM requested_ids LEFT JOIN (FROM popularity_datasets WHERE corpus = 'pooled') USING (entity, mbid)
