SELECT attempt_id, round_no, member_id, outcome,
       CASE WHEN outcome <> 'UNAUTHORIZED' THEN greatest(3 - tries, 0)::INTEGER END AS votes_left
FROM {{judged_attempts}}
