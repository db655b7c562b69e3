SELECT account_id, min(year_no) FILTER (balance >= 2 * p - 1e-6) AS double_year,
       min(year_no) FILTER (balance - p - c * year_no >= p - 1e-6) AS gain_year,
       max(balance) FILTER (year_no = t) - max(balance) FILTER (year_no = greatest(t - 10, 0))
           AS last_decade_change
FROM {{yearly_balances}} GROUP BY 1
