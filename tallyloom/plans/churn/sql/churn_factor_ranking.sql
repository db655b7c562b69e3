WITH rates AS (
    SELECT factor_no, factor, factor_value, count(*) AS n,
           round_even(1000 * count(*) FILTER (has_churned) / count(*), 0) / 10 AS churn_pct
    FROM {{subscriber_factors}} GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY churn_pct DESC, factor_no, factor_value))::INTEGER AS place,
       factor, factor_value, n, churn_pct
FROM rates QUALIFY place <= 15
