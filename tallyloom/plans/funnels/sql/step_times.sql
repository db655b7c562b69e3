-- For each group of events with a visit: its first visit's campaign, and when it reaches each stage.
(WITH events AS (
    SELECT *, date_trunc('month', occurred_at)::DATE AS month_start
    FROM site_events WHERE visitor_id IS NOT NULL
),
visited AS (
    SELECT *, min(occurred_at) FILTER (event_kind = 'visit') OVER (PARTITION BY ARG) AS visit_at
    FROM events
),
registered AS (
    SELECT *, min(occurred_at) FILTER (event_kind = 'register' AND occurred_at > visit_at)
                  OVER (PARTITION BY ARG) AS register_at
    FROM visited
),
tried AS (
    SELECT *, min(occurred_at) FILTER (event_kind = 'trial' AND occurred_at > register_at)
                  OVER (PARTITION BY ARG) AS trial_at
    FROM registered
),
paid AS (
    SELECT *, min(occurred_at) FILTER (event_kind = 'pay' AND occurred_at > trial_at)
                  OVER (PARTITION BY ARG) AS pay_at
    FROM tried
),
renewed AS (
    SELECT *, min(occurred_at) FILTER (event_kind = 'renew' AND occurred_at > pay_at)
                  OVER (PARTITION BY ARG) AS renew_at
    FROM paid
)
SELECT ARG, first(campaign_id ORDER BY occurred_at, event_id) AS campaign_id,
       visit_at, register_at, trial_at, pay_at, renew_at
FROM renewed WHERE event_kind = 'visit' GROUP BY ALL)
