-- Pearson's r for every ordered pair of the variables named, from a table "cases" with the list v of them.
SELECT x, y, count(v[i] + v[j]) AS n,
       CASE WHEN count(DISTINCT v[i]) FILTER (v[j] IS NOT NULL) > 1
             AND count(DISTINCT v[j]) FILTER (v[i] IS NOT NULL) > 1
THEN round(corr(v[i], v[j]), 2) + 0 END AS r
FROM (FROM unnest(ARG) WITH ORDINALITY AS a(x, i), unnest(ARG) WITH ORDINALITY AS b(y, j))
LEFT JOIN cases ON true GROUP BY x, y
