SELECT book_id, title, count(DISTINCT attempt_id) AS votes,
       (sum(votes) OVER ())::BIGINT AS total_votes, count(*) OVER () AS books
FROM books LEFT JOIN vote_attempts USING (book_id)
GROUP BY book_id, title
