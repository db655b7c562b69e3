WITH events AS (
    SELECT DISTINCT *, nullif(lower({{strip|login_name}}), '') AS account
    FROM member_requests WHERE request_kind IN ('code_request', 'code_redeem')
)
SELECT request_id, account, outcome, issued_by, attempts_left FROM {{replayed_codes|false}}
WHERE outcome <> 'sent'
