SELECT * EXCLUDE (sorted), sorted[5 * n // 100 + 1] AS p5, sorted[50 * n // 100 + 1] AS p50,
       sorted[95 * n // 100 + 1] AS p95
FROM (SELECT item, count(*) AS n, avg(outcome) AS mean, min(outcome) AS worst, max(outcome) AS best,
             avg((outcome = 0)::INTEGER) AS ruin_share, list(outcome ORDER BY outcome) AS sorted
      FROM (SELECT DISTINCT * FROM site_events)
      WHERE event_kind = 'tool_saved' AND item IS NOT NULL AND isfinite(outcome) GROUP BY 1)
