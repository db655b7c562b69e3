WITH embedded AS (
    SELECT response_id,
           split_part(substr(payload, strpos(payload, 'window.__DATA__ = ') + 18), ';' || chr(10), 1) AS data
    FROM {{responses|portal_search}} WHERE contains(payload, 'window.__DATA__ = ')
)
SELECT response_id, place::INTEGER AS hit_no, nullif({{string|hit -> 'title'}}, '') AS title,
       nullif(array_to_string([{{strip|part}} FOR part IN string_split({{string|hit -> 'abstract'}}, '/')
                               IF {{strip|part}} <> ''][:3], ' '), '') AS authors,
       nullif(regexp_replace({{strip|{{string|hit -> 'cover_url'}}}}, '^http://', 'https://'), '')
           AS cover_url,
       nullif({{string|hit -> 'url'}}, '') AS detail_url
FROM embedded, unnest({{elements|{{document|data}} -> 'items'}}[:6]) WITH ORDINALITY AS hits(hit, place)
