SELECT round_no, member_id,
       (count(*) FILTER (book_id IN (SELECT book_id FROM book_requests
                                     WHERE request_kind = 'delete')))::INTEGER
           AS votes_removed,
       (count(*) - votes_removed)::INTEGER AS votes_kept, 3 - votes_kept AS votes_left
FROM {{accepted_votes}} GROUP BY 1, 2
