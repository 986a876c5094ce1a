-- uses: ptf_features, robust_scale
SELECT ptf_segment AS segment, count(*) AS users, count(*) / sum(count(*)) OVER () AS share,
       avg(raw.total_using_days) AS mean_days, avg(raw.point_sum) AS mean_points,
       avg(raw.request_count) AS mean_requests, avg(scaled.total_using_days) AS scaled_days,
       avg(scaled.point_sum) AS scaled_points, avg(scaled.request_count) AS scaled_requests
FROM ptf_features AS raw
JOIN robust_scale AS scaled USING (user_id)
LEFT JOIN user_segments USING (user_id)
GROUP BY ptf_segment
