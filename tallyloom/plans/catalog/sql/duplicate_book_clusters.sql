WITH RECURSIVE names AS MATERIALIZED (
    SELECT DISTINCT pos, {{match_key|author}} AS author_key, {{match_key|name}} AS name_key
    FROM books, unnest(list_concat([title], aliases)) AS spellings(name)
),
links AS MATERIALIZED (
    SELECT DISTINCT a.pos, b.pos AS other FROM names a JOIN names b USING (author_key, name_key)
    WHERE author_key <> '' AND name_key <> ''
),
reachable(book_id, pos) AS (
    SELECT book_id, pos FROM books UNION SELECT book_id, other FROM reachable JOIN links USING (pos)
)
SELECT reachable.book_id, arg_min(books.book_id, pos) AS keeper_id, count(*) AS cluster_size
FROM reachable JOIN books USING (pos) GROUP BY 1
