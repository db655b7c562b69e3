WITH changes AS (
    SELECT *, request_kind = 'patch' AS applies FROM {{checked_book_requests}}
    WHERE request_kind IN ('patch', 'delete')
)
SELECT book_id, {{last_sent|title}}, {{last_sent|author}}, {{last_sent|description}}, {{last_sent|cover_url}},
       max(request_id) AS last_request_id
FROM books b LEFT JOIN changes e USING (book_id) GROUP BY 1 HAVING count(*) FILTER (NOT applies) = 0
