WITH passing AS (
    SELECT 1 AS filter_no, * FROM books WHERE item_type = 'book'
    UNION ALL SELECT 2, * FROM books WHERE list_contains(modules, 'weighing') AND lang = 'zh'
    UNION ALL SELECT 3, * FROM books
              WHERE item_type = 'article' AND list_contains(modules, 'downside') AND lang = 'en'
    UNION ALL SELECT 4, * FROM books
)
SELECT filter_no, book_id, title, row_number() OVER (PARTITION BY filter_no ORDER BY pos) AS place
FROM passing
