WITH texts AS (
    SELECT url AS detail_url, [
        {{tidy|replace(replace(replace(replace(replace(replace(
            regexp_replace(html, '<[^>]+>', '', 'g'),
            '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', '''')}}
        FOR html IN [regexp_extract(payload, '(?s)<div[^>]*class="intro"[^>]*>(.*?)</div>', 1),
                     regexp_extract(payload, '<meta[{{space}}]+name="description"[{{space}}]+content="([^"]+)"', 1),
                     regexp_extract(payload, '(?s)<span[^>]*class="[^"]*all[^"]*"[^>]*>(.*?)</span>', 1)]]
                         AS found
    FROM {{newest_by_url|portal_page}}
),
searches AS (
    SELECT query_title, query_author, image_url, [text FOR text IN found IF text <> ''][1] AS text
    FROM {{newest_searches}} JOIN ({{portal_search_links}}) USING (response_id)
    LEFT JOIN texts USING (detail_url)
)
SELECT book_id, coalesce(image_url, cover_url) AS cover_url, coalesce(text, description) AS description,
       image_url IS NOT NULL AS cover_found, text IS NOT NULL AS description_found
FROM books LEFT JOIN searches ON query_title = {{strip|title}} AND query_author = {{strip|author}}
