-- uses: behaviour_values
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM behaviour_values AS a
JOIN behaviour_values AS b ON a.user_id IS NOT DISTINCT FROM b.user_id
GROUP BY 1, 2
