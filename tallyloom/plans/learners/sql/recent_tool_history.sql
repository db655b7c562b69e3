SELECT visitor_id,
       (row_number() OVER (PARTITION BY visitor_id ORDER BY occurred_at DESC, event_id DESC))::INTEGER
           AS recency,
       event_id, occurred_at, item
FROM (SELECT DISTINCT * FROM site_events WHERE event_kind = 'tool_saved' AND visitor_id IS NOT NULL)
QUALIFY recency <= 30
