WITH voters AS (
    SELECT DISTINCT round_no, member_id FROM vote_attempts WHERE member_id IS NOT NULL
), spaced AS (
    SELECT round_no,
           round_no::BIGINT - lag(round_no) OVER in_order AS since,
           lead(round_no) OVER in_order - round_no::BIGINT AS until_next
    FROM voters
    WINDOW in_order AS (PARTITION BY member_id ORDER BY round_no)
)
SELECT round_no, count(*) AS active,
       count(*) FILTER (since IS NULL) AS first_time,
       count(*) FILTER (since = 1) AS retained,
       count(*) FILTER (since > 1) AS won_back,
       count(*) FILTER (until_next IS DISTINCT FROM 1) AS departing,
       departing::DOUBLE * 100 / active AS departing_pct
FROM spaced
GROUP BY round_no
