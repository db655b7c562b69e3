WITH manifest AS {{cleaned_passengers}},
aged AS (SELECT survived, coalesce(age, median(age) OVER ()) AS age FROM manifest),
bins AS (FROM (VALUES ('age_died', 0), ('age_survived', 1)) AS fates(section, fate), range(0, 80, 5)
    AS edges(low))
SELECT 'missing' AS section, label, n, 100 * n / (SELECT count(*) FROM manifest) AS pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM manifest) ON COLUMNS(*) INTO NAME label VALUE n)
WHERE n > 0
UNION ALL SELECT 'overall', 'all', count(*), 100 * avg(survived) FROM manifest
UNION ALL
SELECT 'pclass', pclass::VARCHAR, count(*), 100 * avg(survived) FROM manifest WHERE pclass IS NOT NULL
GROUP BY 2
UNION ALL SELECT 'sex', sex, count(*), 100 * avg(survived) FROM manifest WHERE sex IS NOT NULL GROUP BY 2
UNION ALL
SELECT section, low || '-' || (low + 5), count(age), NULL
FROM bins LEFT JOIN aged ON survived = fate AND age >= low AND (age < low + 5 OR age = 80 AND low = 75)
GROUP BY 1, 2
