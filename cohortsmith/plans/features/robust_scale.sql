-- uses: ptf_values
SELECT user_id,
       max(scaled) FILTER (feature = 'total_using_days') AS total_using_days,
       max(scaled) FILTER (feature = 'point_sum') AS point_sum,
       max(scaled) FILTER (feature = 'request_count') AS request_count
FROM (
    SELECT *, (value - q[2]) / coalesce(nullif(round(q[3] - q[1], 14), 0), 1) AS scaled
    FROM ptf_values
    JOIN (
        SELECT feature, stage, quantile_cont(value, [0.25, 0.5, 0.75]) AS q
        FROM ptf_values WHERE stage = 'log' GROUP BY ALL
    ) USING (feature, stage)
)
GROUP BY user_id
