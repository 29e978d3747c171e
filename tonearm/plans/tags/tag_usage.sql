-- uses: voted_tags
SELECT tag, count(DISTINCT mbid) FILTER (level = 'artist') AS artist_uses,
       count(DISTINCT mbid) FILTER (level = 'recording') AS recording_uses,
       count(DISTINCT mbid) FILTER (level = 'release') AS release_uses,
       count(DISTINCT mbid) FILTER (level = 'release_group') AS release_group_uses,
       list_sum([if(n > 10000, n, 0) FOR n IN [artist_uses, recording_uses, release_uses, release_group_uses]])::BIGINT
           AS popular_uses
FROM voted_tags GROUP BY tag
