WITH sought AS (SELECT request_id, title, author FROM {{checked_book_requests}} WHERE request_kind = 'add')
SELECT request_id, coalesce(confidence, 'none') AS confidence, book_id, description, cover_url
FROM sought LEFT JOIN {{catalog_finds}} USING (title, author)
