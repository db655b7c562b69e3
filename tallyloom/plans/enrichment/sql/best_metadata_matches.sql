WITH keyed AS MATERIALIZED (
    SELECT hits.*, replace(response_kind, '_search', '') AS source, {{plain_text|description}} AS own_text,
           {{match_key|query_title}} AS sought_title, {{match_key|query_author}} AS sought_author,
           {{sought_names|query_author}} AS names,
           {{match_key|title}} AS found_title, {{match_key|authors}} AS found_author
    FROM (FROM ({{portal_search_hits}}) UNION ALL BY NAME FROM ({{provider_hits}})) AS hits
    JOIN fetched_responses USING (response_id)
),
pages_read AS (
    SELECT url AS detail_url, first(description ORDER BY response_id DESC) AS page_text
    FROM ({{portal_page_descriptions}}) GROUP BY 1
),
candidates AS (
    SELECT response_id, source, hit_no, confidence, cover_url,
           CASE WHEN source <> 'portal' THEN nullif({{shorten|own_text}}, '')
                WHEN confidence <> 'low' THEN page_text END AS description
    FROM (SELECT * EXCLUDE (description), {{match_verdict}} FROM keyed WHERE {{keys_overlap|title}})
    LEFT JOIN pages_read USING (detail_url)
)
SELECT response_id, source, hit_no, confidence,
       10 * list_position(['low', 'medium', 'high'], confidence)
           + 2 * (description IS NOT NULL)::INTEGER + 2 * (cover_url IS NOT NULL)::INTEGER AS score_tenths,
       description, cover_url
FROM candidates WHERE cover_url IS NOT NULL OR source <> 'portal' AND description IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY score_tenths DESC, hit_no) = 1
