WITH factors AS {{subscriber_factors}}
SELECT a.factor AS factor_a, a.factor_value AS value_a, b.factor AS factor_b, b.factor_value AS value_b,
       count(*) AS n, count(*) FILTER (a.has_churned) AS churned, 100 * churned / n AS churn_pct,
       churn_pct / (SELECT nullif(100 * count(*) FILTER (churn = 'Yes') / count(*), 0)
                    FROM subscribers) AS lift
FROM factors a JOIN factors b ON a.line_no = b.line_no AND a.factor_no < b.factor_no
GROUP BY 1, 2, 3, 4
