-- uses: ptf_features, robust_scale
SELECT user_id,
       coalesce((days - avg(days) OVER ()) / nullif(stddev_pop(days) OVER (), 0), 0) AS t,
       coalesce((sent - avg(sent) OVER ()) / nullif(stddev_pop(sent) OVER (), 0), 0) AS f,
       point_sum AS p
FROM (
    SELECT user_id, ln(1 + total_using_days) AS days, ln(1 + request_count) AS sent
    FROM ptf_features
)
JOIN robust_scale USING (user_id)
