WITH counts AS (
    SELECT period_kind, date_trunc(period_kind, voted_at)::DATE AS period_start, book_id, count(*) AS votes
    FROM {{accepted_votes}}, (VALUES ('week'), ('month')) AS periods(period_kind) GROUP BY ALL
)
SELECT period_kind, period_start, item_type,
       (row_number() OVER (PARTITION BY period_kind, period_start, item_type
                           ORDER BY votes DESC, pos))::INTEGER AS place,
       book_id, title, votes
FROM counts JOIN books USING (book_id) QUALIFY place <= 3
