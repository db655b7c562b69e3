WITH logins AS (
    SELECT DISTINCT request_id, nullif(lower({{strip|login_name}}), '') AS typed
    FROM member_requests WHERE request_kind = 'login'
),
identities AS (
    SELECT member_id, 'username' AS matched_by, lower(username) AS typed FROM members
    UNION ALL SELECT member_id, 'email', lower({{strip|email}}) FROM members
)
SELECT request_id, member_id, matched_by FROM logins LEFT JOIN identities USING (typed)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY member_id, matched_by DESC) = 1
