-- The table events(request_id, account, request_kind, requested_at, code_ok) walked account by account.
-- The argument says whether the cooldown applies.
(WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, epoch_us(requested_at) AS t,
           row_number() OVER (PARTITION BY account ORDER BY request_id) AS turn
    FROM events WHERE account IS NOT NULL
),
walk(account, turn, request_id, outcome, wait_seconds, attempts_left, issued_by, held_by, held_at, failures)
    AS (
    SELECT DISTINCT account, 0::BIGINT, NULL::BIGINT, '', NULL::BIGINT, NULL::INTEGER, NULL::BIGINT,
           NULL::BIGINT,
           NULL::BIGINT, 0
    FROM queue
    UNION ALL
    SELECT q.account, q.turn, q.request_id,
           CASE WHEN request_kind = 'code_request'
                THEN if(ARG AND t < held_at + 60000000, 'too_frequent', 'sent')
                WHEN held_by IS NULL THEN 'not_found' WHEN t > held_at + 600000000 THEN 'expired'
                WHEN code_ok THEN 'used' WHEN failures = 2 THEN 'locked' ELSE 'invalid' END AS verdict,
           CASE WHEN verdict = 'too_frequent' THEN ceil((held_at + 60000000 - t) / 1e6)::BIGINT END,
           CASE WHEN verdict IN ('invalid', 'locked') THEN 2 - failures END,
           held_by,
           CASE WHEN verdict = 'sent' THEN q.request_id
                WHEN verdict IN ('too_frequent', 'invalid') THEN held_by END,
           CASE WHEN verdict = 'sent' THEN t WHEN verdict IN ('too_frequent', 'invalid') THEN held_at END,
           CASE verdict WHEN 'invalid' THEN failures + 1 WHEN 'too_frequent' THEN failures ELSE 0 END
    FROM walk JOIN queue q ON q.account = walk.account AND q.turn = walk.turn + 1
) FROM walk WHERE turn > 0)
