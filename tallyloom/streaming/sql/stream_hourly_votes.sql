SELECT date_trunc('hour', voted_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (member_id IS NULL) AS anonymous, count(*) FILTER (pos IS NULL) AS unknown_book,
       count(DISTINCT member_id) AS senders
FROM (SELECT DISTINCT * FROM vote_attempts) LEFT JOIN books USING (book_id) GROUP BY 1
