WITH searches(query_no, phrase, only_type) AS (
    VALUES (1, 'habit', NULL), (2, 'c++', NULL), (3, '方法', 'book'), (4, 'article logic', NULL),
           (5, '100%', NULL), (6, 'économie', NULL), (7, '', 'talk')
),
texts AS (
    SELECT *, lower(concat(title, ' ', author, ' ', description, ' ', item_type, ' ',
                           array_to_string([coalesce(tag, '') FOR tag IN tags], ' '))) AS text
    FROM books
)
SELECT query_no, book_id, title, pos
FROM searches JOIN texts ON contains(text, phrase) AND (only_type IS NULL OR item_type = only_type)
