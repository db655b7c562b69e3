SELECT account_id, unnest(['monthly', 'early', 'late']) AS plan_name,
       unnest([m * (12 * t), c * 10, c * 30]) AS invested,
       unnest([list_sum([m * pow(1 + r / 12, months) FOR months IN range(12 * t)]),
               list_sum([c * pow(1 + r, years) FOR years IN range(31, 41)]),
               list_sum([c * pow(1 + r, years) FOR years IN range(1, 31)])]) AS final_value
FROM {{limited_accounts}}
