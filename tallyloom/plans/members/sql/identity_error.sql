-- The code of the first rule that the columns username and email break, else null.
CASE WHEN regexp_full_match(username, '[\x{4E00}-\x{9FA5}A-Za-z0-9_-]{2,32}') IS NOT TRUE
     THEN 'INVALID_USERNAME'
     WHEN length(email) > 254 OR NOT regexp_full_match(email, '[^{{space}}@]+@[^{{space}}@]+\.[^{{space}}@]+')
     THEN 'INVALID_EMAIL' END
