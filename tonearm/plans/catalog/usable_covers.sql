-- The front images that are not PDFs.
SELECT release_mbid, release_group_mbid, cover.caa_id, cover.ordering
FROM (SELECT release_mbid, release_group_mbid, unnest(covers) AS cover FROM releases)
WHERE cover.caa_id IS NOT NULL AND cover.is_front AND cover.mime_type <> 'application/pdf'
