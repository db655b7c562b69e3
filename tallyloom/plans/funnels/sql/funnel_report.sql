WITH scenarios AS (
    SELECT c, {{half_signing_up}},
           c[1]::HUGEINT * (20 * c[2] + c[1]) // nullif(20 * c[1], 0) AS p2,
           p2 * (20 * c[3] + c[2]) // nullif(20 * c[2], 0) AS p3,
           p3 * (20 * c[4] + c[3]) // nullif(20 * c[3], 0) AS p4
    FROM (SELECT {{stage_counts}} AS c FROM funnel_days)
)
SELECT {{stage_measures}}, [c[1], s2, s3, s4][i]::BIGINT AS first_step_users,
       [c[1], p2, p3, p4][i]::BIGINT AS plus_five_users
FROM scenarios, range(1, 6) AS stages(i)
