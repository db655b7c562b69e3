SELECT event_id, visitor_id,
       if(reversibility = 'no', 3, 0)
           + CASE duration WHEN 'week' THEN 0 WHEN 'month' THEN 1 WHEN 'year' THEN 2
                           WHEN 'lifetime' THEN 4 END
           + CASE reach WHEN 'self' THEN 0 WHEN 'family' THEN 1 WHEN 'team' THEN 2 WHEN 'company' THEN 3 END
           AS score,
       CASE WHEN score <= 2 THEN 1 WHEN score <= 5 THEN 2 WHEN score <= 8 THEN 3
            WHEN score > 8 THEN 4 END AS tier,
       (reversibility = 'no' OR duration = 'lifetime') IS TRUE AS one_way,
       (tier = 4) IS TRUE AS warn,
       (NOT one_way AND duration = 'week' AND reach = 'self') IS TRUE AS overthinking
FROM (SELECT DISTINCT event_id, visitor_id, params.*
      FROM site_events WHERE event_kind = 'tool_saved' AND item = 'decision-check')
