-- How well the keys found match those sought, given that the titles overlap.
if(sought_title = found_title, 'exact', 'partial') AS title_match,
{{keys_overlap|author}}
    OR len([name FOR name IN names IF length(name) >= 2 AND contains(found_author, name)]) > 0
        AS author_match,
['low', 'medium', 'high'][1 + (title_match = 'exact')::INTEGER + author_match::INTEGER] AS confidence
