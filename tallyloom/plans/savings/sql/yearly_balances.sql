-- Every account's balance, worked out year by year.
(WITH RECURSIVE years AS (
    SELECT *, 0 AS year_no, p AS balance FROM {{limited_accounts}}
    UNION ALL
    SELECT * REPLACE (year_no + 1 AS year_no, balance * pow(1 + r / f, f) + c AS balance)
    FROM years WHERE year_no < t
) FROM years)
