SELECT visitor_id, count(*) AS modules_done, count(*) / 7 AS progress, max(first_at) AS last_new_at
FROM (SELECT visitor_id, item, min(occurred_at) AS first_at FROM site_events
      WHERE event_kind = 'module_done' AND visitor_id IS NOT NULL AND item IS NOT NULL GROUP BY ALL)
GROUP BY 1
