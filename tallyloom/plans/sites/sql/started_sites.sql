-- Each site with a book list: its newest list, counters and user votes, and its status.
(WITH sites AS (
    SELECT site_id, if(list.payload IS NULL, '[]'::JSON, list.doc) AS books, store.payload AS saved,
           store.doc,
           list_has_any(json_keys(store.doc), ['bookVotes', 'userVotes']) AS is_current,
           if(is_current, coalesce(nullif(store.doc -> 'bookVotes', 'null'), '{}'), store.doc) AS counters,
           coalesce(nullif(store.doc -> 'userVotes', 'null'), '{}') AS users
    FROM {{newest_documents|book_list}} AS list
    LEFT JOIN {{newest_documents|vote_store}} AS store USING (site_id)
)
SELECT *, CASE
    WHEN json_type(books) IS DISTINCT FROM 'ARRAY'
      OR len([book FOR book IN {{elements|books}}
              IF json_type(book, ['$.id', '$.title', '$.author', '$.description', '$.coverUrl'])
                 IS DISTINCT FROM repeat(['VARCHAR'], 5)]) > 0 THEN 'bad_books'
    WHEN saved IS NULL THEN 'created'
    WHEN json_type(counters) IS DISTINCT FROM 'OBJECT' OR json_type(users) <> 'OBJECT'
      OR len([n FOR n IN json_extract(counters, '$.*')
              IF json_type(n) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR try_cast(n AS DOUBLE) % 1 <> 0
                 OR coalesce(try_cast(n AS HUGEINT), -1) NOT BETWEEN 0 AND 9007199254740992]) > 0
      OR len([votes FOR votes IN json_extract(users, '$.*') IF json_type(votes) <> 'ARRAY']) > 0
      OR len([vote FOR vote IN json_extract(users, '$.*[*]')
              IF json_type(vote, ['$.bookId', '$.votedAt']) IS DISTINCT FROM repeat(['VARCHAR'], 2)]) > 0
    THEN 'bad_votes'
    WHEN is_current THEN 'current' ELSE 'migrated' END AS status
FROM sites)
