WITH answers AS (
    SELECT visitor_id, item || '=' || selected AS answer FROM site_events
    WHERE event_kind = 'quiz_answer' AND visitor_id IS NOT NULL AND item IN ('q1', 'q2', 'q3', 'q4', 'q5')
      AND selected IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY visitor_id, item ORDER BY occurred_at DESC, event_id DESC) = 1
)
SELECT visitor_id, count(*)::INTEGER AS answered,
       bool_or(answer = 'q2=0')::INTEGER AS anchoring, bool_or(answer = 'q3=0')::INTEGER AS framing,
       bool_or(answer = 'q5=0')::INTEGER AS availability, bool_or(answer = 'q4=0')::INTEGER AS loss_aversion,
       bool_or(answer = 'q1=1')::INTEGER AS conjunction,
       anchoring + framing + availability + loss_aversion + conjunction AS total,
       CASE WHEN total <= 1 THEN 'low' WHEN total <= 3 THEN 'middle' ELSE 'high' END AS tier,
       CASE 1 WHEN anchoring THEN 'anchoring' WHEN framing THEN 'framing'
              WHEN availability THEN 'availability'
              WHEN loss_aversion THEN 'loss_aversion' WHEN conjunction THEN 'conjunction' END AS first_bias
FROM answers GROUP BY 1
