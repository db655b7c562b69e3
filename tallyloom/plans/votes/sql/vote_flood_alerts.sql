SELECT member_id, voted_at::DATE AS vote_date, count(DISTINCT attempt_id) AS attempts,
       min(voted_at) AS first_at, max(voted_at) AS last_at
FROM vote_attempts
WHERE member_id IS NOT NULL
GROUP BY ALL
HAVING attempts > 10
