SELECT query_title, query_author, url, response_id,
       CASE WHEN (content_type ILIKE 'image/%') IS NOT TRUE THEN 'not_image'
            WHEN byte_size BETWEEN 1 AND 5242880 THEN 'stored' ELSE 'bad_size' END AS verdict,
       CASE WHEN verdict = 'stored' THEN
           '/covers/fetched/book-cover-' || left(sha1(concat_ws(chr(10), query_title, query_author, url)), 16)
           || CASE lower({{strip|split_part(content_type, ';', 1)}})
                  WHEN 'image/gif' THEN '.gif' WHEN 'image/jpeg' THEN '.jpg' WHEN 'image/jpg' THEN '.jpg'
                  WHEN 'image/png' THEN '.png' WHEN 'image/svg+xml' THEN '.svg' WHEN 'image/webp' THEN '.webp'
                  ELSE coalesce(nullif(regexp_extract(
                      lower(regexp_extract(url, '^[^?#]*')), '\.(gif|jpg|jpeg|png|svg|webp)$'), ''),
                      '.jpg') END
       END AS stored_path
FROM {{responses|cover}} WHERE query_title IS NOT NULL AND query_author IS NOT NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY query_title, query_author, url)
