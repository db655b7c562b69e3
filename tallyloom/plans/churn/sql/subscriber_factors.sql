-- One row per subscriber and known risk factor.
(SELECT line_no, churn IS NOT DISTINCT FROM 'Yes' AS has_churned, factor, factor_value,
        list_position(['contract', 'payment_method', 'internet_service', 'online_security', 'tech_support',
                       'online_backup', 'device_protection', 'dependents', 'partner', 'paperless_billing',
                       'senior_citizen'], factor) AS factor_no
 FROM (SELECT * REPLACE (CASE senior_citizen WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS senior_citizen)
       FROM subscribers)
 UNPIVOT (factor_value FOR factor IN (
     contract, payment_method, internet_service, online_security, tech_support, online_backup,
     device_protection, dependents, partner, paperless_billing, senior_citizen))
 WHERE factor_value <> '')
