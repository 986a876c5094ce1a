-- uses: behaviour_features
SELECT user_id, ln(1 + greatest(COLUMNS(* EXCLUDE (user_id, pending_chat)), 0)::HUGEINT),
       ln(1 + pending_chat::HUGEINT - min(pending_chat) OVER ()) AS pending_chat
FROM behaviour_features
