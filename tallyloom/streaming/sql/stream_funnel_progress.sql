SELECT visitor_id, list_count([visit_at, register_at, trial_at, pay_at, renew_at])::INTEGER AS deepest_stage,
       visit_at, register_at, trial_at, pay_at, renew_at
FROM {{step_times|visitor_id}}
