SELECT line_no, customer_id, gender, senior_citizen::VARCHAR AS senior_citizen, tenure::VARCHAR AS tenure,
       contract, payment_method, {{money_text|{{finite|monthly_charges}}}} AS monthly_charges,
       {{money_text|total_charges}} AS total_charges, churn
FROM (FROM {{cleaned_subscribers}} ORDER BY line_no LIMIT 8)
