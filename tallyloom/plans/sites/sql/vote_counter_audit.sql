WITH stores AS (
    FROM {{saved_documents|vote_store}}
    WHERE json_type(doc -> 'bookVotes') = 'OBJECT' AND json_type(doc -> 'userVotes') = 'OBJECT'
),
counters AS (
    SELECT file_id, unnest(json_keys(doc -> 'bookVotes')) AS book_id,
           unnest(doc -> '$.bookVotes.*') AS counter
    FROM stores
),
logged AS (
    SELECT file_id, book ->> '$' AS book_id, count(*) AS n
    FROM stores, unnest(doc -> '$.userVotes.*[*].bookId') AS votes(book)
    WHERE json_type(book) = 'VARCHAR' GROUP BY ALL
)
SELECT file_id, book_id, if(counter IS NULL, 0, {{integer|counter}}) AS stored_votes,
       coalesce(n, 0) AS logged_votes
FROM counters FULL JOIN logged USING (file_id, book_id)
WHERE stored_votes IS DISTINCT FROM logged_votes
