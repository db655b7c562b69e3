WITH schemes(scheme, edges) AS (VALUES ('histogram', range(0, 73, 6)), ('curve', [0, 6, 12, 24, 48, 72])),
bins AS (
    SELECT scheme, bin_no::INTEGER AS bin_no, edges[bin_no] AS low, edges[bin_no + 1] AS high
    FROM schemes, unnest(range(1, len(edges))) AS numbers(bin_no)
)
SELECT scheme, bin_no, low || '-' || high AS label,
       count(line_no) FILTER (churn = 'Yes') AS churned, count(line_no) - churned AS stayed,
       100 * churned / nullif(count(line_no), 0) AS churn_pct
FROM bins LEFT JOIN subscribers ON tenure <= high AND (tenure > low OR tenure = 0 AND low = 0)
GROUP BY 1, 2, 3
