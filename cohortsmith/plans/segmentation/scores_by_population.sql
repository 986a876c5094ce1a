-- Quantile scores among all users and among payers. Edges are kept multiplied by the number of
-- levels, which makes them integers.
-- uses: ptf_features
WITH rated AS (
    SELECT *, unnest([3, 5]) AS levels
    FROM (
        SELECT 'all' AS population, * FROM ptf_features
        UNION ALL
        SELECT 'payers', * FROM ptf_features
        WHERE point_sum > (SELECT median(point_sum) FROM ptf_features)
    ) UNPIVOT (value FOR feature IN (total_using_days, point_sum, request_count))
), cuts AS (
    SELECT population, levels, feature,
           [(levels - step % levels) * sorted[step // levels + 1]
            + step % levels * coalesce(sorted[step // levels + 2], 0)
            FOR step IN [edge * (len(sorted) - 1) FOR edge IN range(levels + 1)]] AS edges
    FROM (
        SELECT population, levels, feature, list(value ORDER BY value) AS sorted
        FROM rated GROUP BY ALL
    )
), scores AS (
    SELECT population, levels, user_id, feature,
           CASE WHEN list_unique(edges) <= levels THEN 1
                ELSE 1 + len([edge FOR edge IN edges[2:levels] IF edge < value * levels])
           END::INT AS score
    FROM rated JOIN cuts USING (population, levels, feature)
)
SELECT population, levels, user_id,
       max(score) FILTER (feature = 'total_using_days') AS days_score,
       max(score) FILTER (feature = 'point_sum') AS point_score,
       max(score) FILTER (feature = 'request_count') AS request_score,
       sum(score)::INT AS total_score
FROM scores
GROUP BY ALL
