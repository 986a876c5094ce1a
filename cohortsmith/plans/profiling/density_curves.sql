-- uses: ptf_values
WITH grid AS (
    SELECT *, low + span * grid_point / 199 AS x
    FROM (
        SELECT feature, stage, min(value) AS low, max(value) - min(value) AS span,
               stddev_samp(value) * pow(count(*), -0.2) AS width,
               unnest(range(200))::INT AS grid_point
        FROM ptf_values WHERE stage = 'log' GROUP BY feature, stage HAVING span > 0
    )
)
SELECT feature, grid_point, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
FROM (
    SELECT feature, grid_point, x,
           avg(exp(-0.5 * pow((x - value) / width, 2)) / (width * sqrt(2 * pi()))) AS height
    FROM grid JOIN ptf_values USING (feature, stage)
    GROUP BY ALL
)
