-- The vote counts of new users, outliers included.
-- uses: question_set_pieces
SELECT user_id, coalesce(cast_votes, 0) AS create_times, coalesce(pieces, 0) AS join_times,
       create_times + join_times AS total_votes_count
FROM (
    SELECT user_id, count(created_at) AS cast_votes FROM accounts_userquestionrecord
    GROUP BY user_id HAVING count(*) FILTER (created_at < '2023-05-01') = 0
)
FULL JOIN (
    SELECT user_id, count(question_piece_id) AS pieces FROM question_set_pieces
    GROUP BY user_id HAVING count(*) FILTER (created_at < '2023-05-01') = 0
) USING (user_id)
WHERE user_id IS NOT NULL
