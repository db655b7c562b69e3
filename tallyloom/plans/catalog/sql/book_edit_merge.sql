WITH edits AS (
    SELECT *, request_kind = 'patch' OR error_code IS NULL AS applies
    FROM {{checked_book_requests}} WHERE request_kind IN ('replace', 'patch')
)
SELECT book_id, {{last_sent|title}}, {{last_sent|author}}, {{last_sent|description}}, {{last_sent|cover_url}},
       count(*) FILTER (applies) AS edits_applied, count(*) FILTER (NOT applies) AS edits_refused,
       max(request_id) FILTER (applies) AS last_request_id
FROM books b LEFT JOIN edits e USING (book_id) GROUP BY 1
