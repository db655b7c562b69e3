WITH searches AS (FROM {{newest_searches}} JOIN ({{portal_search_links}}) USING (response_id)),
records AS (FROM {{newest_by_url|portal_page}} JOIN ({{portal_page_records}}) USING (response_id)),
followed AS (
    SELECT request_id,
           CASE WHEN r.title = '' OR r.author = '' THEN 'invalid' WHEN s.response_id IS NULL THEN 'no_search'
                WHEN NOT has_redirect THEN 'no_link' WHEN redirect_url IS NULL THEN 'bad_link'
                WHEN p.response_id IS NULL THEN 'no_page'
                WHEN p.title IS NULL AND p.description IS NULL THEN 'unparsed'
                ELSE 'suggested' END AS outcome,
           coalesce(p.title, r.title) AS title, coalesce(p.author, r.author) AS author, p.description,
           p.cover_url
    FROM {{checked_book_requests}} AS r
    LEFT JOIN searches s ON s.query_title = r.title AND s.query_author = r.author
    LEFT JOIN records p ON p.url = redirect_url
    WHERE request_kind = 'add'
)
FROM followed WHERE outcome = 'suggested'
UNION ALL BY NAME SELECT request_id, outcome FROM followed WHERE outcome <> 'suggested'
