WITH customers AS (
    SELECT customer_id, line_no, {{finite|monthly_charges}} AS charges, ((churn = 'Yes') IS TRUE)::INT AS churned,
           list_filter([
               if(contract = 'Month-to-month', 'long_contract', NULL),
               if(tenure BETWEEN 0 AND 6, 'onboarding', NULL),
               if(online_security = 'No' OR tech_support = 'No', 'add_services', NULL),
               if(internet_service = 'Fiber optic' AND payment_method = 'Online cheque', 'billing_check', NULL)
           ], lambda name: name IS NOT NULL) AS measures
    FROM subscribers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1
),
rated AS (
    SELECT *, avg(churned) OVER (PARTITION BY measures) AS risk, avg(churned) OVER () AS overall FROM customers
)
SELECT measure, customer_id, charges AS monthly_charges, risk, risk * charges AS revenue_at_risk,
       row_number() OVER (PARTITION BY measure ORDER BY risk DESC, charges DESC NULLS LAST, line_no) AS priority
FROM (SELECT *, unnest(measures) AS measure FROM rated)
WHERE churned = 0 AND (measure <> 'add_services' OR risk > overall)
