SELECT account_id, year_no, balance, year_no = t AS is_final
FROM {{yearly_balances}} WHERE year_no % 10 = 0 OR year_no = t
