-- The elements of a JSON array; anything else has none.
coalesce(json_extract(ARG, '$[*]'), [])
