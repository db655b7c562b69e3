SELECT campaign_id, i::INTEGER AS stage_idx, c[i] AS users,
       [c[1], s2, s3, s4, s5][i]::BIGINT AS scenario_users,
       scenario_users - users AS gain, 100 * gain / nullif(users, 0) AS gain_pct
FROM (SELECT *, {{half_signing_up}}
      FROM (SELECT campaign_id, {{stage_counts}} AS c FROM funnel_days GROUP BY 1)),
     range(1, 6) AS stages(i)
