WITH profiles AS (
    SELECT file_id, entry_no AS profile_no, {{string|entry -> 'slug'}} AS slug,
           {{string|entry -> 'name'}} AS name, {{string|entry -> 'englishName'}} AS english_name
    FROM {{saved_entries|thinkers}}
)
SELECT file_id, profile_no, book_id, slug, title,
       row_number() OVER (PARTITION BY file_id, profile_no ORDER BY pos) AS work_no
FROM profiles JOIN books ON author <> '' AND (author = name OR author = english_name)
