-- The distinct book requests with their fields stripped, and the code of the first rule that each breaks.
(SELECT *, CASE
    WHEN length(title) NOT BETWEEN 1 AND 80 THEN 'INVALID_BOOK_TITLE'
    WHEN length(author) NOT BETWEEN 1 AND 80 THEN 'INVALID_BOOK_AUTHOR'
    WHEN length(description) > 300 OR description = '' AND request_kind <> 'add'
    THEN 'INVALID_BOOK_DESCRIPTION'
    WHEN cover_url = '' AND request_kind = 'add' THEN NULL
    WHEN length(cover_url) > 300 OR NOT regexp_full_match(cover_url, '(/|http://|https://)[^{{space}}]*')
    THEN 'INVALID_BOOK_COVER_URL' END AS error_code
 FROM (SELECT DISTINCT request_id, request_kind, book_id,
              {{strip|coalesce(COLUMNS('^(title|author|description|cover_url)$'), '')}}
       FROM book_requests))
