WITH events AS (
    SELECT DISTINCT r.*, account
    FROM member_requests r
    LEFT JOIN (SELECT lower(username) AS name, min(member_id) AS account FROM members GROUP BY 1)
           ON name = lower({{strip|login_name}})
    WHERE request_kind IN ('code_request', 'code_redeem')
)
SELECT request_id, account AS member_id, outcome, wait_seconds, attempts_left FROM {{replayed_codes|true}}
UNION ALL BY NAME SELECT request_id, 'user_not_found' AS outcome FROM events WHERE account IS NULL
