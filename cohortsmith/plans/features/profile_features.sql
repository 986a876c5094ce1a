-- uses: new_profiles, id_lists
SELECT id AS user_id, coalesce(len(friends.ids), 0) AS friend_count,
       coalesce(len(blocked.ids), 0) AS block_count, coalesce(report_count, 0) AS report_count,
       coalesce(pending_chat, 0) AS pending_chat, coalesce(pending_votes, 0) AS pending_votes_count
FROM new_profiles
LEFT JOIN id_lists AS friends ON friend_id_list = friends.text
LEFT JOIN id_lists AS blocked ON block_user_id_list = blocked.text
