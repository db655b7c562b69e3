WITH additions AS (FROM {{checked_book_requests}} WHERE request_kind = 'add'),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY request_id) + (
        SELECT coalesce(max(try_cast(regexp_extract(book_id, '^book-([0-9]{1,18})$', 1) AS BIGINT)), 0)
        FROM books
    ) AS number
    FROM additions WHERE error_code IS NULL
)
SELECT request_id, 'ADDED' AS outcome, printf('book-%03d', number) AS book_id, title, author,
       coalesce(nullif(n.description, ''), m.description, '《' || title || '》是' || author || '创作的一本候选图书。')
           AS description,
       coalesce(nullif(n.cover_url, ''), m.cover_url, '/covers/default.svg') AS cover_url,
       CASE WHEN n.description <> '' THEN 'supplied' WHEN m.description IS NOT NULL THEN 'fetched'
            ELSE 'fallback' END AS description_from,
       CASE WHEN n.cover_url <> '' THEN 'supplied' WHEN m.cover_url IS NOT NULL THEN 'fetched'
            ELSE 'fallback' END AS cover_from
FROM numbered n LEFT JOIN ({{merged_book_metadata}}) AS m USING (title, author)
UNION ALL BY NAME
SELECT request_id, error_code AS outcome FROM additions WHERE error_code IS NOT NULL
