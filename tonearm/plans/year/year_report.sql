-- uses: year_listening_summary, year_listens_per_day, year_top_entities, year_similar_users, year_top_genres
-- uses: year_artist_map, year_release_years, year_new_releases, eligible_discoveries, eligible_missed_tracks
SELECT user_id, listen_count, top_weekday,
       (SELECT count(*) FROM year_listens_per_day WHERE user_id = s.user_id AND listen_count > 0)::INT AS active_days,
       (SELECT arg_min(name, rank) FROM year_top_entities
           WHERE user_id = s.user_id AND entity = 'artists') AS top_artist,
       (SELECT other_user_id FROM year_similar_users WHERE user_id = s.user_id AND rank = 1) AS nearest_user_id,
       (SELECT count(*) FROM year_top_genres WHERE user_id = s.user_id)::INT AS genre_rows,
       (SELECT count(*) FROM year_artist_map WHERE user_id = s.user_id)::INT AS country_rows,
       (SELECT count(*) FROM year_release_years WHERE user_id = s.user_id)::INT AS release_year_rows,
       (SELECT count(*) FROM year_new_releases WHERE user_id = s.user_id)::INT AS new_release_rows,
       (SELECT least(count(*), 50) FROM eligible_discoveries WHERE user_id = s.user_id)::INT AS discovery_tracks,
       (SELECT least(count(*), 50) FROM eligible_missed_tracks WHERE user_id = s.user_id)::INT AS missed_tracks
FROM year_listening_summary s
