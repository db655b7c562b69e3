WITH titles AS (
    SELECT {{string|entry -> 'slug'}} AS slug,
           first(entry ->> 'title' ORDER BY file_id, entry_no) AS module_title
    FROM {{saved_entries|modules}} WHERE json_type(entry -> 'title') = 'VARCHAR' GROUP BY 1
),
listed AS (SELECT book_id, slug, place FROM books, unnest(modules) WITH ORDINALITY AS slugs(slug, place))
SELECT book_id, coalesce(string_agg(module_title, ' | ' ORDER BY place), '') AS module_titles,
       count(module_title)::INTEGER AS resolved, (count(place) - resolved)::INTEGER AS dangling
FROM books LEFT JOIN listed USING (book_id) LEFT JOIN titles USING (slug) GROUP BY 1
