SELECT campaign_id, month_start, {{stage_measures}}, 100 * c[5] / nullif(c[1], 0) AS overall_pct
FROM (SELECT campaign_id, date_trunc('month', report_date)::DATE AS month_start, {{stage_counts}} AS c
      FROM funnel_days GROUP BY ALL),
     range(1, 6) AS stages(i)
