WITH sign_ups AS (
    SELECT visitor_id, min(occurred_at) AS since, date_trunc('week', min(occurred_at))::DATE AS cohort_week
    FROM site_events WHERE event_kind = 'register' AND visitor_id IS NOT NULL GROUP BY visitor_id
),
weeks AS (
    SELECT *, unnest(range(((SELECT max(occurred_at)::DATE FROM site_events) - cohort_week) // 7 + 1))::INT AS week_no
    FROM sign_ups
),
states AS (
    SELECT w.visitor_id, cohort_week, week_no,
           bool_or((occurred_at::DATE - cohort_week) // 7 = week_no) AS is_active,
           bool_or((occurred_at::DATE - cohort_week) // 7 = week_no - 1) AS was_active,
           bool_or((occurred_at::DATE - cohort_week) // 7 <= week_no AND event_kind = 'pay') AS has_paid
    FROM weeks w JOIN site_events e ON e.visitor_id = w.visitor_id AND occurred_at >= since GROUP BY ALL
)
SELECT cohort_week, week_no, count(*) AS cohort_size, count(*) FILTER (is_active) AS active,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed,
       count(*) FILTER (is_active AND NOT was_active AND week_no > 0) AS returned,
       count(*) FILTER (has_paid) AS paid, 100 * active / cohort_size AS retention_pct
FROM states GROUP BY cohort_week, week_no
