-- uses: ptf_values
WITH bins AS (
    SELECT *, unnest(range(CASE WHEN span > 0 THEN 50 ELSE 1 END))::INT AS bin
    FROM (
        SELECT feature, stage, min(value) AS low, max(value) - min(value) AS span
        FROM ptf_values GROUP BY ALL
    )
), counts AS (
    SELECT feature, stage, count(*) AS users,
           least(floor(round(coalesce(50 * (value - low) / nullif(span, 0), 0), 9)), 49) AS bin
    FROM ptf_values
    JOIN (SELECT DISTINCT feature, stage, low, span FROM bins) USING (feature, stage)
    GROUP BY ALL
)
SELECT feature, stage, bins.bin, low + span * bins.bin / 50 AS lower_edge,
       low + span * (bins.bin + 1) / 50 AS upper_edge, coalesce(users, 0) AS users
FROM bins LEFT JOIN counts USING (feature, stage, bin)
