WITH sought AS (SELECT request_id, title AS typed FROM {{checked_book_requests}} WHERE request_kind = 'add'),
matches AS (
    SELECT request_id, 'title' AS matched_by, pos
    FROM sought JOIN books ON nullif(typed, '') = {{strip|title}}
    UNION ALL
    SELECT request_id, 'alias', pos
    FROM sought JOIN (SELECT pos, unnest(aliases) AS other FROM books)
        ON nullif(lower(typed), '') = lower({{strip|other}})
)
SELECT request_id, matched_by, book_id, title, author
FROM sought LEFT JOIN matches USING (request_id) LEFT JOIN books USING (pos)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY matched_by DESC, pos) = 1
