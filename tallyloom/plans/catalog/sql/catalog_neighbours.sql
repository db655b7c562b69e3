SELECT book_id, lag(book_id) OVER whole AS prev_id, lead(book_id) OVER whole AS next_id,
       lag(book_id) OVER of_type AS prev_of_type, lead(book_id) OVER of_type AS next_of_type
FROM books WINDOW whole AS (ORDER BY pos), of_type AS (PARTITION BY item_type ORDER BY pos)
