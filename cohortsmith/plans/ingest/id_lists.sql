-- Every well-formed id list in the raw tables, with its items.
SELECT text, [try_cast(item AS BIGINT) FOR item IN regexp_extract_all(text, '-?[0-9]+')] AS ids
FROM (
    SELECT friend_id_list AS text FROM accounts_user
    UNION SELECT block_user_id_list FROM accounts_user
    UNION SELECT question_piece_id_list FROM polls_questionset
)
WHERE regexp_full_match(text, '\s*\[\s*(-?(0|[1-9][0-9]*)\s*(,\s*-?(0|[1-9][0-9]*)\s*)*)?\]\s*')
  AND len(ids) = list_count(ids)
