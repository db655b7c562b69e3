WITH catalogs AS (
    SELECT site_id, [{{string|book -> 'id'}} FOR book IN {{elements|doc}}] AS ids
    FROM {{newest_documents|book_list}} WHERE json_type(doc) = 'ARRAY'
)
SELECT site_id, user_key, (count(*) FILTER (list_contains(ids, book_id)))::INTEGER AS counted,
       (count(*) - counted)::INTEGER AS orphans, greatest(3 - count(*), 0)::INTEGER AS votes_left
FROM ({{user_votes_flatten}}) JOIN {{newest_documents|user_votes}} USING (file_id)
JOIN catalogs USING (site_id)
GROUP BY 1, 2
