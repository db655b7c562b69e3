WITH parts AS (
    SELECT response_id, payload,
           [{{tidy|name}} FOR name IN regexp_extract_all(
                regexp_extract(payload, '(?is)<div id="info"[^>]*>(.*?)</div>', 1),
                '(?i)<a[{{space}}][^>]*href="/author/[^"]*"[^>]*>([^<]+)</a>', 1)] AS names,
           regexp_extract_all(payload, '(?is)<div class="intro">(.*?)</div>', 1) AS intros
    FROM {{responses|portal_page}}
),
measured AS (SELECT *, [length(intro) FOR intro IN intros] AS lengths FROM parts),
split AS (
    SELECT *, [{{tidy|regexp_replace(html, '<[^>]+>', '', 'g')}} FOR html IN regexp_extract_all(
                   intros[list_position(lengths, list_max(lengths))], '(?is)<p>(.*?)</p>', 1)] AS paragraphs
    FROM measured
)
SELECT response_id,
       nullif({{tidy|regexp_extract(payload, '<span property="v:itemreviewed">([^<]+)</span>', 1)}}, '')
           AS title,
       nullif(array_to_string([name FOR name, place IN names
                               IF name <> '' AND list_position(names, name) = place], '、'), '') AS author,
       nullif(array_to_string([text FOR text IN paragraphs
                               IF length(text) > 4 AND text NOT LIKE '--%' AND text NOT LIKE '【%'][:5],
                               chr(10)), '')
           AS description,
       nullif(regexp_extract(payload, '(?is)<div id="mainpic"[^>]*>.*?<a class="nbg"[^>]*href="([^"]+)"', 1),
              '') AS cover_url
FROM split
