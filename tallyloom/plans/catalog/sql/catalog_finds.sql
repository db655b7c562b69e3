-- The book, if any, that each distinct title and author in the table "sought" finds in the catalog.
(SELECT s.title, s.author, b.book_id, b.description, b.cover_url,
        if(nullif(lower({{strip|s.author}}), '') = lower({{strip|b.author}}), 'high', 'medium') AS confidence
 FROM (SELECT DISTINCT title, author FROM sought) AS s
 JOIN books b ON nullif(lower({{strip|s.title}}), '') = lower({{strip|b.title}})
 QUALIFY row_number() OVER (PARTITION BY s.title, s.author ORDER BY confidence, pos DESC) = 1)
