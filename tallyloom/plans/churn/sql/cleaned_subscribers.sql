-- The subscribers with their outcome, and with their total charges parsed and filled.
(SELECT * EXCLUDE (parsed) REPLACE (coalesce(parsed, median(parsed) OVER ()) AS total_charges),
        parsed IS NULL AS was_filled,
        churn IS NOT DISTINCT FROM 'Yes' AS has_churned
 FROM (SELECT *, {{parse_number|{{strip|total_charges}}}} AS parsed FROM subscribers))
