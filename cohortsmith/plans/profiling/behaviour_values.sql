-- One row per user and behaviour feature, and one row of nulls per feature so that none is absent.
-- uses: behaviour_features
SELECT user_id, feature, value::DOUBLE AS value
FROM (FROM behaviour_features UNION ALL BY NAME SELECT NULL AS user_id)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
