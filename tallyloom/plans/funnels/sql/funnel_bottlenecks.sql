WITH steps AS (
    SELECT campaign_id, i::INTEGER AS step, c[i] - c[i + 1] AS lost,
           CASE WHEN c[i] > 0 THEN 100 * lost / c[i] END AS drop_pct,
           CASE WHEN c[i] > 0 THEN 100 * c[i + 1] / c[i] END AS conversion_pct
    FROM (SELECT campaign_id, {{stage_counts}} AS c FROM funnel_days GROUP BY 1), range(1, 5) AS numbers(i)
)
SELECT campaign_id, first(step ORDER BY lost DESC, step) AS most_lost_step, max(lost) AS most_lost,
       first(step ORDER BY drop_pct DESC, step) FILTER (drop_pct IS NOT NULL) AS worst_step,
       max(drop_pct) AS worst_drop_pct,
       first(step ORDER BY conversion_pct DESC, step) FILTER (conversion_pct IS NOT NULL) AS best_step,
       max(conversion_pct) AS best_conversion_pct
FROM steps GROUP BY 1
