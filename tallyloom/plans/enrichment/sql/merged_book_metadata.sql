WITH sought AS (
    FROM (SELECT DISTINCT {{strip|title}} AS title, {{strip|author}} AS author
          FROM (SELECT title, author FROM books
                UNION ALL SELECT title, author FROM book_requests WHERE request_kind = 'add'))
    WHERE title <> '' AND author <> ''
),
offers AS (
    SELECT title, author, source, confidence, nullif(description, '') AS description,
           nullif(cover_url, '') AS url,
           list_position(['portal', 'volumes', 'shelf', 'local'], source) AS turn
    FROM (SELECT query_title AS title, query_author AS author, best.*
          FROM ({{best_metadata_matches}}) AS best JOIN {{newest_searches}} USING (response_id)
          UNION ALL BY NAME SELECT 'local' AS source, * FROM {{catalog_finds}})
),
consulted AS (
    FROM offers
    WINDOW earlier AS (PARTITION BY title, author ORDER BY turn
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(description) OVER earlier = 0 OR count(url) OVER earlier = 0
),
merged AS (
    SELECT title, author, arg_min(description, turn) AS description, arg_min(url, turn) AS url,
           string_agg(source, '+' ORDER BY turn) AS sources,
           coalesce(arg_min(confidence, list_position(['high', 'medium', 'low'], confidence)), 'none')
               AS best,
           count(*) FILTER (confidence = 'low' OR source = 'local' AND confidence = 'medium') > 0
               AS needs_review
    FROM sought LEFT JOIN consulted USING (title, author) GROUP BY 1, 2
)
SELECT title, author, description, coalesce(stored_path, merged.url) AS cover_url, sources,
       best AS confidence,
       needs_review
FROM merged
LEFT JOIN ({{cover_manifest}}) AS kept
    ON query_title = title AND query_author = author AND kept.url = merged.url
