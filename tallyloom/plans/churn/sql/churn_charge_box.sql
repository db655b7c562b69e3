WITH boxes AS (
    SELECT churned, count(monthly_charges) AS n, quantile_cont(monthly_charges, [0, 0.25, 0.5, 0.75, 1]) AS q
    FROM (VALUES (true), (false)) AS fates(churned)
    LEFT JOIN subscribers ON churned = (churn IS NOT DISTINCT FROM 'Yes') AND isfinite(monthly_charges)
    GROUP BY churned
)
SELECT churned, n, greatest(q[1], q[2] - 1.5 * (q[4] - q[2])) AS whisker_low,
       q[2] AS q1, q[3] AS median, q[4] AS q3, least(q[5], q[4] + 1.5 * (q[4] - q[2])) AS whisker_high
FROM boxes
