SELECT file_id, entry_no AS archive_no, place::INTEGER AS record_no,
       {{string|entry -> 'archivedAt'}} AS archived_at,
       {{integer|record -> 'userId'}} AS user_no, {{integer|record -> 'bookId'}} AS book_no,
       {{string|record -> 'timestamp'}} AS voted_at,
       archived_at || user_no || book_no || voted_at IS NOT NULL AS is_complete
FROM {{saved_entries|vote_history}},
     unnest({{elements|entry -> 'records'}}) WITH ORDINALITY AS records(record, place)
