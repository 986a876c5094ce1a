-- uses: ptf_values
SELECT feature, stage, skew AS population_skewness,
       CASE WHEN n > 2 THEN skew * sqrt(n * (n - 1)) / (n - 2) END AS adjusted_skewness,
       coalesce(nonpositive, 0) AS nonpositive_users
FROM (
    SELECT feature, unnest(['raw', 'log']) AS stage
    FROM unnest(['total_using_days', 'point_sum', 'request_count']) AS features (feature)
)
LEFT JOIN (
    SELECT feature, stage, count(*) AS n, count(*) FILTER (value <= 0) AS nonpositive,
           CASE WHEN min(value) < max(value) THEN avg(gap ** 3) / avg(gap ** 2) ** 1.5 END AS skew
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature, stage) AS gap FROM ptf_values)
    GROUP BY feature, stage
) USING (feature, stage)
