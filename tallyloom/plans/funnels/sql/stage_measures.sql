-- The measures of stage i of a funnel with counts c.
i::INTEGER AS stage_idx, ['visitors', 'registrations', 'trials', 'payments', 'renewals'][i] AS stage,
c[i] AS users, c[i - 1] - c[i] AS lost, 100 * c[i] / nullif(c[i - 1], 0) AS conversion_pct,
100 * lost / nullif(c[i - 1], 0) AS drop_pct, 100 * c[i] / nullif(c[1], 0) AS retention_pct
