WITH cases AS (
    SELECT *, unnest(['baseline', 'low_fee', 'high_fee', 'inflation', 'debt']) AS scenario,
           unnest([r, r - 0.001, r - 0.01, (1 + r) / 1.03 - 1, 0.18]) AS x
    FROM {{limited_accounts}}
)
SELECT segment, scenario, count(*) AS accounts, sum(p * pow(1 + x, t)) AS total_value,
       sum(p * pow(1 + x, t) - p * pow(1 + r, t)) AS gap
FROM cases GROUP BY 1, 2
