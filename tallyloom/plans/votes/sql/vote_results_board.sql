WITH counts AS (
    SELECT round_no, book_id, pos, count(attempt_id) AS votes
    FROM (FROM books, (SELECT DISTINCT round_no FROM vote_attempts))
    LEFT JOIN {{accepted_votes}} USING (round_no, book_id) GROUP BY ALL
)
SELECT round_no, book_id, votes, (sum(votes) OVER (PARTITION BY round_no))::BIGINT AS total_votes,
       coalesce(floor(100 * votes / nullif(total_votes, 0) + 0.5), 0)::INTEGER AS share_pct,
       row_number() OVER (PARTITION BY round_no ORDER BY votes DESC, pos) AS place,
       CASE WHEN place <= 3 AND votes > 0 THEN place::INTEGER END AS badge,
       votes > 0 AND votes = max(votes) OVER (PARTITION BY round_no) AS is_leader
FROM counts
