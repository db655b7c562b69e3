-- Sign-ups that share a name or an email with another are walked one by one, keeping the lists of
-- those taken.
WITH RECURSIVE sign_ups AS MATERIALIZED (
    SELECT *, lower(username) AS name, {{identity_error}} AS error,
           name IN (SELECT lower(username) FROM members) AS name_in_use,
           (email IN (SELECT lower({{strip|email}}) FROM members)) IS TRUE AS email_in_use
    FROM (SELECT DISTINCT request_id, {{strip|coalesce(login_name, '')}} AS username,
                 lower({{strip|coalesce(email, '')}}) AS email
          FROM member_requests WHERE request_kind = 'register')
),
hopeful AS MATERIALIZED (
    SELECT request_id, name, email,
           count(*) OVER (PARTITION BY name) + count(*) OVER (PARTITION BY email) > 2 AS is_contested
    FROM sign_ups WHERE error IS NULL AND NOT name_in_use AND NOT email_in_use
),
queue AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY request_id) AS turn FROM hopeful
                       WHERE is_contested),
walk(turn, wins, names, emails) AS (
    SELECT 0::BIGINT, false, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT queue.turn, NOT list_contains(names, name) AND NOT list_contains(emails, email) AS is_free,
           if(is_free, list_append(names, name), names), if(is_free, list_append(emails, email), emails)
    FROM walk JOIN queue ON queue.turn = walk.turn + 1
),
accepted AS (
    SELECT request_id, name, email FROM hopeful WHERE NOT is_contested
    UNION ALL SELECT request_id, name, email FROM queue JOIN walk USING (turn) WHERE wins
)
SELECT request_id, username, email, CASE
    WHEN error IS NOT NULL THEN error
    WHEN name_in_use OR EXISTS (FROM accepted a WHERE a.name = s.name AND a.request_id < s.request_id)
    THEN 'USERNAME_EXISTS'
    WHEN request_id IN (SELECT request_id FROM accepted) THEN 'ACCEPTED' ELSE 'EMAIL_EXISTS' END AS outcome
FROM sign_ups s
