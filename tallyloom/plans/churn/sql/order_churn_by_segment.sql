SELECT c_mktsegment AS segment, count(*) AS customers, count(*) FILTER (o_custkey IS NULL) AS churned,
       100 * churned / customers AS churn_pct
FROM customer
LEFT JOIN (SELECT DISTINCT o_custkey FROM orders WHERE o_orderdate >= '2000-08-01') ON o_custkey = c_custkey
WHERE c_mktsegment IS NOT NULL GROUP BY 1
