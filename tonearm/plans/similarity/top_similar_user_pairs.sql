-- uses: similar_users
SELECT row_number() OVER (ORDER BY similarity DESC, user_name0, user_name1)::INT AS rank, *
FROM (
    SELECT least(a.user_name, b.user_name) AS user_name0, greatest(a.user_name, b.user_name) AS user_name1,
           round(max(similarity), 3) AS similarity
    FROM similar_users JOIN accounts a USING (user_id) JOIN accounts b ON b.user_id = other_user_id
    GROUP BY ALL)
QUALIFY rank <= 200
