SELECT round_no, member_id, count(attempt_id)::INTEGER AS votes_used, 3 - votes_used AS votes_left,
       coalesce(string_agg(book_id, ',' ORDER BY attempt_id), '') AS books_chosen
FROM (FROM members, (SELECT DISTINCT round_no FROM vote_attempts))
LEFT JOIN {{accepted_votes}} USING (round_no, member_id) GROUP BY 1, 2
