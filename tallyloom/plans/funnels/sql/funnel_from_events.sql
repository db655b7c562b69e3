WITH funnels AS (
    SELECT month_start, campaign_id,
           [count(visit_at), count(register_at), count(trial_at), count(pay_at), count(renew_at)] AS c
    FROM {{step_times|visitor_id, month_start}} GROUP BY ALL
)
SELECT month_start, campaign_id, i::INTEGER AS stage_idx, c[i] AS users,
       100 * c[i] / nullif(c[i - 1], 0) AS conversion_pct
FROM funnels, range(1, 6) AS stages(i)
