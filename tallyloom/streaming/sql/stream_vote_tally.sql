SELECT round_no, book_id, count(DISTINCT attempt_id) AS votes, max(voted_at) AS last_vote_at
FROM vote_attempts JOIN books USING (book_id) GROUP BY ALL
