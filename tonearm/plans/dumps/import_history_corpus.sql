SELECT split_part(string_split(file_name, '/')[-1], '.', 1) AS user_id, to_timestamp(fields[1]::BIGINT) AS listened_at,
       string_split(nullif(fields[2], ''), ',') AS artist_credit_mbids, nullif(fields[3], '') AS release_mbid,
       nullif(fields[4], '') AS recording_mbid
FROM (SELECT file_name, string_split(line, chr(9)) AS fields FROM history_lines)
WHERE len(fields) = 4 AND regexp_full_match(fields[1], '[0-9]{1,10}')
