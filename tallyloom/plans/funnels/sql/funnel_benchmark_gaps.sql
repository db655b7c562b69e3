SELECT channel, week_start, i::INTEGER AS step_no, 100 * c[i + 1] / nullif(c[i], 0) AS conversion_pct,
       conversion_pct - 60 AS gap_points, conversion_pct < 60 AS below_target
FROM (SELECT channel, date_trunc('week', report_date)::DATE AS week_start, {{stage_counts}} AS c
      FROM funnel_days WHERE report_date IS NOT NULL AND channel <> '' GROUP BY ALL),
     range(1, 5) AS steps(i)
