SELECT campaign_id, spend, c[4] AS wins, spend / nullif(wins, 0) AS cost_per_win, wins * 12e4 AS revenue,
       wins * (c[2] + 2e-2 * c[1]) / nullif(c[2], 0) AS scenario_wins,
       spend / nullif(scenario_wins, 0) AS scenario_cost_per_win, scenario_wins * 12e4 AS scenario_revenue
FROM (SELECT campaign_id, coalesce(sum({{finite|ad_spend}}), 0) AS spend, {{stage_counts}} AS c
      FROM funnel_days GROUP BY 1)
