SELECT attempt_id, round_no, member_id, book_id, outcome,
       CASE WHEN outcome = 'ACCEPTED' THEN (3 - tries)::INTEGER END AS votes_left,
       CASE WHEN outcome = 'ACCEPTED'
            THEN row_number() OVER (PARTITION BY round_no, book_id, outcome ORDER BY attempt_id) END
                AS book_votes
FROM {{judged_attempts}}
