SELECT *, (sum(votes) OVER (PARTITION BY round_no, book_id ORDER BY vote_date))::BIGINT AS running_votes,
       100 * votes / sum(votes) OVER (PARTITION BY round_no, vote_date) AS day_share_pct
FROM (SELECT round_no, book_id, voted_at::DATE AS vote_date, count(*) AS votes FROM {{accepted_votes}}
      GROUP BY ALL)
