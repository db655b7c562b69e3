WITH blocks AS (
    SELECT response_id, url, regexp_extract_all(payload, '(?s)<div class="intro">(.*?)</div>', 1) AS intros,
           regexp_extract(payload, '(?i)<meta[{{space}}]+[^>]*(?:property|name)=["'']og:description["'']'
                                   || '[^>]*content=["'']([^"'']*)["''][^>]*>', 1) AS shared
    FROM {{responses|portal_page}}
),
texts AS (
    SELECT response_id, url, nullif({{plain_text|coalesce(intros[2], intros[1])}}, '') AS intro,
           nullif({{strip|{{decode_entities|shared}}}}, '') AS meta
    FROM blocks
)
SELECT response_id, url, coalesce({{shorten|intro}}, meta) AS description,
       CASE WHEN intro IS NOT NULL THEN 'intro' WHEN meta IS NOT NULL THEN 'meta' END AS found_in
FROM texts
