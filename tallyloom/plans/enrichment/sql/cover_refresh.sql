SELECT book_id,
       CASE WHEN regexp_full_match(b.cover_url, '/covers/(default|book-[0-9]+)\.svg') IS NOT TRUE
            THEN 'skipped'
            WHEN m.cover_url IS NULL THEN 'not_found'
            WHEN m.cover_url = b.cover_url THEN 'unchanged' ELSE 'updated' END AS outcome,
       if(outcome = 'updated', m.cover_url, b.cover_url) AS cover_url,
       if(outcome = 'skipped', 'existing', coalesce(m.sources, 'none')) AS sources,
       if(outcome = 'skipped', 'manual', coalesce(m.confidence, 'none')) AS confidence
FROM books b LEFT JOIN ({{merged_book_metadata}}) AS m
    ON m.title = {{strip|b.title}} AND m.author = {{strip|b.author}}
