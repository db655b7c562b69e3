SELECT account_id, year_no, balance AS compound_value,
       p * (1 + r * year_no) + c * (year_no + r * year_no * (year_no - 1) / 2) AS simple_value,
       p + c * year_no AS invested, if(r = 0, 0, balance - invested) AS compound_gain,
       simple_value - invested AS simple_gain
FROM {{yearly_balances}}
