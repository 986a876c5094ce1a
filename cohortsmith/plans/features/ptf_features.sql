-- uses: usage_days_ranking, purchase_features, request_counts
SELECT user_id, total_using_days, coalesce(point_sum, 0) AS point_sum,
       coalesce(request_count, 0) AS request_count
FROM usage_days_ranking
LEFT JOIN purchase_features USING (user_id)
LEFT JOIN request_counts USING (user_id)
