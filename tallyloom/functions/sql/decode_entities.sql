-- Text with its named and numeric entities decoded in one pass.
array_to_string([
    coalesce(
        MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
        '&nbsp;': ' '}[lower(token)],
        [CASE WHEN code <= 1114111 AND code NOT BETWEEN 55296 AND 57343 THEN chr(code) END
         FOR code IN [try_cast(
             '0' || nullif(regexp_extract(token, '^&#(\d+|x[0-9a-fA-F]+);$', 1), '') AS INTEGER)]][1],
        token)
    FOR token IN regexp_extract_all(coalesce(ARG, ''), '&#?[0-9a-zA-Z]+;|&|[^&]+')], '')
