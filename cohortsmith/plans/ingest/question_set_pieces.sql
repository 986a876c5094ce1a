-- uses: id_lists
SELECT id AS set_id, user_id,
       unnest(CASE WHEN len(ids) > 0 THEN ids ELSE [NULL] END) AS question_piece_id, created_at
FROM polls_questionset
LEFT JOIN id_lists ON question_piece_id_list = text
