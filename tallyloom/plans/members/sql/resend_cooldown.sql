WITH events AS (
    SELECT DISTINCT *, nullif(lower({{strip|login_name}}), '') AS account
    FROM member_requests WHERE request_kind = 'code_request'
)
SELECT request_id, account, outcome = 'sent' AS accepted, coalesce(wait_seconds, 0) AS wait_seconds
FROM {{replayed_codes|true}}
