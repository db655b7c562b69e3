WITH cases AS (
    SELECT [tenure, {{finite|monthly_charges}}, total_charges, senior_citizen, has_churned::INTEGER] AS v
    FROM {{cleaned_subscribers}}
)
{{correlations|['tenure', 'monthly_charges', 'total_charges', 'senior_citizen', 'churn']}}
