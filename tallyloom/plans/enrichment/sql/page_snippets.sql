SELECT page_id, {{shorten|text}} AS snippet, length(text) > 300 AS was_cut
FROM (SELECT page_id, coalesce({{plain_text|html}}, '') AS text FROM pages)
