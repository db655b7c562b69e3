WITH s AS {{cleaned_subscribers}},
listed(section, label) AS (
    VALUES ('contract', 'Month-to-month'), ('contract', 'One year'), ('contract', 'Two year'),
           ('internet_service', 'DSL'), ('internet_service', 'Fiber optic'), ('internet_service', 'No')
)
SELECT 'meta' AS section, 'rows' AS label, count(*) AS n, 100 * avg(has_churned::INTEGER) AS measure FROM s
UNION ALL SELECT 'meta', 'churned', count(*), NULL FROM s WHERE has_churned
UNION ALL SELECT 'meta', 'stayed', count(*), NULL FROM s WHERE NOT has_churned
UNION ALL SELECT 'meta', 'tenure', count(tenure), avg(tenure) FROM s
UNION ALL SELECT 'meta', 'monthly_charges', count(*), avg(monthly_charges) FROM s
          WHERE isfinite(monthly_charges)
UNION ALL
SELECT 'meta', 'total_charges', count(*) FILTER (was_filled), median(total_charges) FILTER (NOT was_filled)
FROM s
UNION ALL
SELECT section, label, count(line_no), 100 * avg(has_churned::INTEGER)
FROM listed LEFT JOIN s ON label = if(section = 'contract', contract, internet_service) GROUP BY ALL
UNION ALL
SELECT 'payment_method', payment_method, count(*), 100 * avg(has_churned::INTEGER)
FROM s WHERE payment_method <> '' GROUP BY ALL
