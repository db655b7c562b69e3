-- The users s2 to s5 at the later stages of a funnel with counts c if half of its visitors sign up.
c[1]::HUGEINT // 2 AS s2, s2 * c[3] // nullif(c[2], 0) AS s3, s3 * c[4] // nullif(c[3], 0) AS s4,
s4 * c[5] // nullif(c[4], 0) AS s5
