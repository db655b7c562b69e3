SELECT * EXCLUDE (book_id) FROM {{checked_book_requests}} WHERE request_kind IN ('add', 'replace')
