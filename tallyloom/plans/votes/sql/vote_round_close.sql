SELECT round_no, count(attempt_id) AS votes_cleared, count(DISTINCT member_id) AS voters,
       count(DISTINCT book_id) AS books_voted, (SELECT count(*) FROM books) AS books_reset,
       min(voted_at) AS first_vote_at, max(voted_at) AS last_vote_at, votes_cleared > 0 AS archived
FROM (SELECT DISTINCT round_no FROM vote_attempts WHERE round_no < (SELECT max(round_no) FROM vote_attempts))
LEFT JOIN {{accepted_votes}} USING (round_no) GROUP BY 1
