WITH good AS MATERIALIZED (FROM {{started_sites}} WHERE status NOT LIKE 'bad%'),
entries AS (
    SELECT site_id, unnest(books ->> '$[*].id') AS book_id, unnest(books ->> '$[*].title') AS title,
           unnest(books ->> '$[*].author') AS author, generate_subscripts(books ->> '$[*].id', 1) AS entry_no
    FROM good
),
counters AS (SELECT site_id, unnest(json_keys(counters)) AS book_id, unnest(counters -> '$.*') AS n FROM good),
voters AS (
    SELECT site_id, user_key, unnest(votes ->> '$[*].bookId') AS book_id
    FROM (SELECT site_id, unnest(json_keys(users)) AS user_key, unnest(users -> '$.*') AS votes FROM good)
),
listed AS MATERIALIZED (
    SELECT *, if(list_contains(names, ''), ['', site_id::VARCHAR, book_id], names) AS work
    FROM (SELECT *, [{{match_key|title}}, {{match_key|author}}] AS names FROM entries)
    QUALIFY row_number() OVER (PARTITION BY site_id, book_id ORDER BY entry_no) = 1
),
audiences AS (
    SELECT work, count(DISTINCT (site_id, user_key)) AS n_voters
    FROM listed JOIN voters USING (site_id, book_id) GROUP BY work
),
works AS (
    SELECT site_id, book_id, title, author, entry_no, coalesce(n_voters, 0) AS voters,
           count(DISTINCT site_id) OVER (PARTITION BY work) AS sites,
           (sum(coalesce(try_cast(n AS BIGINT), 0)) OVER (PARTITION BY work))::BIGINT AS votes
    FROM listed LEFT JOIN counters USING (site_id, book_id) LEFT JOIN audiences USING (work)
    QUALIFY row_number() OVER (PARTITION BY work ORDER BY site_id, entry_no) = 1
)
SELECT site_id, book_id, title, author, sites, votes, voters,
       row_number() OVER (ORDER BY votes DESC, site_id, entry_no) AS place
FROM works
