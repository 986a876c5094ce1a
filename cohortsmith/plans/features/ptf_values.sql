-- One row per user, PTF feature and stage.
-- uses: ptf_features
SELECT user_id, feature, unnest(['raw', 'log']) AS stage, unnest([raw, ln(1 + raw)]) AS value
FROM ptf_features UNPIVOT (raw FOR feature IN (total_using_days, point_sum, request_count))
