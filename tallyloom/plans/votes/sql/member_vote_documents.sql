SELECT round_no, member_id, count(*)::INTEGER AS total,
       to_json({
           userId: member_id,
           total: count(*),
           votes: list({bookId: book_id, createdAt: strftime(voted_at, '%Y-%m-%dT%H:%M:%S.%gZ')}
                       ORDER BY slot)
       })::VARCHAR AS document
FROM {{accepted_votes}} GROUP BY 1, 2
