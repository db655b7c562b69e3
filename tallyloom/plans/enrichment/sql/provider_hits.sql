WITH volumes AS (
    SELECT response_id, place, hit -> 'volumeInfo' AS info
    FROM {{responses|volumes_search}},
         unnest({{elements|{{document|payload}} -> 'items'}}) WITH ORDINALITY AS hits(hit, place)
),
shelf AS (
    SELECT response_id, place, hit, {{string|hit -> 'key'}} AS work_key
    FROM {{responses|shelf_search}},
         unnest({{elements|{{document|payload}} -> 'docs'}}[:5]) WITH ORDINALITY AS hits(hit, place)
),
works AS (SELECT url, {{document|payload}} -> 'description' AS told FROM {{newest_by_url|shelf_work}})
SELECT response_id, place::INTEGER AS hit_no, nullif({{string|info -> 'title'}}, '') AS title,
       {{joined_strings|info -> 'authors'}} AS authors,
       nullif({{string|info -> 'description'}}, '') AS description,
       nullif(regexp_replace({{strip|[
           link ->> '$' FOR link IN json_extract(
               info -> 'imageLinks',
               ['extraLarge', 'large', 'medium', 'small', 'thumbnail', 'smallThumbnail'])
           IF {{string|link}} <> ''][1]}}, '^http://', 'https://'), '') AS cover_url
FROM volumes
UNION ALL
SELECT response_id, place::INTEGER, nullif({{string|hit -> 'title'}}, ''),
       {{joined_strings|hit -> 'author_name'}},
       nullif(coalesce({{string|told}}, {{string|told -> 'value'}}), ''),
       'https://covers.shelf.example/b/' || coalesce(
           'id/' || nullif({{integer|hit -> 'cover_i'}}, 0),
           'isbn/' || nullif(array_to_string([
               if(contains('!''()*', letter), letter, url_encode(letter))
               FOR letter IN string_split({{string|hit -> '$.isbn[0]'}}, '')], ''), '')) || '-L.jpg'
FROM shelf LEFT JOIN works
    ON work_key LIKE '/works/%' AND url = 'https://shelf.example' || work_key || '.json'
