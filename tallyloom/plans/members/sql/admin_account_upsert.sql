WITH grants AS (
    SELECT lower(username) AS name, min(request_id) AS first_id, arg_min(username, request_id) AS spelt,
           arg_max(email, request_id) AS new_email
    FROM (SELECT request_id, {{strip|login_name}} AS username,
                 lower({{strip|coalesce(nullif(r.email, ''), username || '@example.com')}}) AS email
          FROM member_requests r WHERE request_kind = 'make_admin')
    WHERE ({{identity_error}}) IS NULL GROUP BY 1
),
owners AS (
    SELECT *, CASE WHEN member_id = min(member_id) OVER (PARTITION BY lower(username))
                   THEN lower(username) END AS name
    FROM members
)
SELECT CASE WHEN member_id IS NULL THEN 'inserted' WHEN first_id IS NULL THEN 'kept'
            ELSE 'updated' END AS change_kind,
       coalesce(member_id, first_id) AS origin_id, coalesce(username, spelt) AS username,
       coalesce(new_email, email) AS email,
       if(first_id IS NOT NULL OR member_role = 'admin', 'admin', 'user') AS member_role
FROM owners FULL JOIN grants USING (name)
