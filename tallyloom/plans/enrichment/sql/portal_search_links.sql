WITH found AS (
    SELECT response_id,
           nullif(regexp_extract(payload, 'href="https://www\.portal\.example/link2/\?url=([^&"]+)', 1), '')
               AS target,
           nullif(regexp_extract(payload, 'https?://book\.portal\.example/subject/\d+/'), '') AS plain,
           nullif(regexp_extract(payload, '%2Fsubject%2F(\d+)%2F', 1), '') AS subject,
           nullif(regexp_extract(payload, 'https?://img\d+\.portal\.example/view/subject/[lms]/public/'
                                          || '[a-zA-Z0-9]+\.(jpg|png|webp)'), '') AS image
    FROM {{responses|portal_search}}
)
SELECT response_id, target IS NOT NULL AS has_redirect,
       CASE WHEN regexp_full_match(target, '([^%]|%[0-9a-fA-F]{2})*')
            THEN try(url_decode(target)) END AS redirect_url,
       coalesce(plain, 'https://book.portal.example/subject/' || subject || '/') AS detail_url,
       regexp_replace(image, '/subject/[ms]/', '/subject/l/') AS image_url
FROM found
