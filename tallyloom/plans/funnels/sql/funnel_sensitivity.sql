WITH cases AS (
    SELECT campaign_id, c, target, steps, lifted::INTEGER AS lifted_step,
           [c[i + 1] / nullif(c[i], 0) + if(lifted IN (0, i), 0.05, 0) FOR i IN range(1, 5)] AS rate
    FROM (SELECT campaign_id, {{stage_counts}} AS c FROM funnel_days GROUP BY 1),
         (VALUES ('payments', 3), ('renewals', 4)) AS targets(target, steps), range(0, 5) AS lifts(lifted)
    WHERE lifted <= steps
)
SELECT campaign_id, target, lifted_step,
       c[1] * rate[1] * rate[2] * rate[3] * if(steps = 4, rate[4], 1) AS expected_users,
       100 * (expected_users / nullif(c[steps + 1], 0) - 1) AS gain_pct
FROM cases
