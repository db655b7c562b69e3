WITH delays AS (
    SELECT unnest([1, 2, 3, 4]) AS step_no, unnest(['register', 'trial', 'pay', 'renew']) AS step,
           (epoch_us(unnest([register_at, trial_at, pay_at, renew_at]))
            - epoch_us(unnest([visit_at, register_at, trial_at, pay_at]))) / 1e6 AS seconds
    FROM {{step_times|visitor_id}}
)
SELECT step_no, step, count(*) AS visitors,
       median(seconds) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM delays WHERE seconds IS NOT NULL GROUP BY ALL
