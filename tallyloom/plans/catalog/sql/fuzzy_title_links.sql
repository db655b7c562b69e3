WITH sought AS MATERIALIZED (
    SELECT DISTINCT request_id, {{match_key|title}} AS sought_title, {{match_key|author}} AS sought_author,
           {{sought_names|author}} AS names
    FROM book_requests WHERE request_kind = 'add'
),
found AS MATERIALIZED (
    SELECT book_id, {{match_key|title}} AS found_title, {{match_key|author}} AS found_author FROM books
)
SELECT request_id, book_id, {{match_verdict}} FROM sought JOIN found ON {{keys_overlap|title}}
