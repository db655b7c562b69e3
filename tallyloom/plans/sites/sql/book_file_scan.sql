SELECT file_id, entry_no, {{string|entry -> 'id'}} AS book_id, {{string|entry -> 'title'}} AS title,
       {{string|entry -> 'author'}} AS author, {{string|entry -> 'description'}} AS description,
       {{string|entry -> 'coverUrl'}} AS cover_url,
       CASE WHEN book_id || title || author || description || cover_url IS NULL
            THEN 'bad_entry' END AS problem
FROM {{saved_entries|book_list}}
UNION ALL BY NAME
SELECT file_id, 0 AS entry_no, if(doc IS NULL, 'malformed', 'not_array') AS problem
FROM {{saved_documents|book_list}} WHERE payload IS NOT NULL AND json_type(doc) IS DISTINCT FROM 'ARRAY'
