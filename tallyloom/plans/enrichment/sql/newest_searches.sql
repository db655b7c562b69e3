-- The last successful search for each book at each provider.
(FROM fetched_responses WHERE http_status = 200 AND ends_with(response_kind, '_search')
 QUALIFY response_id = max(response_id) OVER (PARTITION BY response_kind, query_title, query_author))
