WITH finals AS (
    -- The second factor undoes the rounding of 1 + r, which would spoil the logarithm of a tiny rate.
    SELECT *, ln(1 + r) * (r / nullif((1 + r) - 1, 0)) AS log_growth
    FROM {{yearly_balances}} WHERE year_no = t
)
SELECT segment, count(*) AS accounts, sum(balance) AS final_value, final_value / sum(p) AS multiple,
       sum(p) / final_value AS principal_share, sum(c * t) / final_value AS deposit_share,
       if(max(r) = 0, 0, 1 - principal_share - deposit_share) AS gain_share,
       avg(ln(2) / log_growth) AS doubling_years, avg(0.72 / nullif(r, 0)) AS rule72_years
FROM finals GROUP BY 1
