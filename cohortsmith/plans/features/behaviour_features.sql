-- uses: vote_activity, purchase_features, request_counts, profile_features, new_users_per_table
SELECT user_id,
       coalesce(total_votes_count, 0) AS total_votes_count,
       coalesce(purchase_count, 0) AS purchase_count,
       coalesce(friend_count, 0) AS friend_count,
       coalesce(pending_votes_count, 0) AS pending_votes_count,
       coalesce(friend_request_count, 0) AS friend_request_count,
       coalesce(block_count, 0) AS block_count,
       coalesce(report_count, 0) AS report_count,
       coalesce(pending_chat, 0) AS pending_chat
FROM vote_activity
FULL JOIN profile_features USING (user_id)
FULL JOIN (
    SELECT user_id, point_sum AS purchase_count
    FROM purchase_features JOIN new_users_per_table USING (user_id)
    WHERE table_name = 'accounts_paymenthistory'
) USING (user_id)
FULL JOIN (
    SELECT user_id, timed_request_count AS friend_request_count
    FROM request_counts JOIN new_users_per_table USING (user_id)
    WHERE table_name = 'accounts_friendrequest'
) USING (user_id)
