WITH records AS (
    SELECT file_id, saved_at, unnest(json_keys(doc)) AS user_key, unnest(doc -> '$.*') AS record
    FROM {{saved_documents|user_votes}}
)
SELECT file_id, user_key,
       (row_number() OVER (PARTITION BY file_id, user_key ORDER BY place))::INTEGER AS vote_no,
       vote ->> 'bookId' AS book_id,
       coalesce({{string|vote -> 'createdAt'}}, strftime(saved_at, '%Y-%m-%dT%H:%M:%S.%gZ')) AS created_at,
       (count(*) OVER (PARTITION BY file_id, user_key))::INTEGER AS total
FROM records, unnest({{elements|record -> 'votes'}}) WITH ORDINALITY AS votes(vote, place)
WHERE json_type(vote -> 'bookId') = 'VARCHAR'
