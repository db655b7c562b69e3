SELECT round_no, book_id, title, votes, total_votes, share_pct
FROM ({{vote_results_board}}) JOIN books USING (book_id) WHERE is_leader
