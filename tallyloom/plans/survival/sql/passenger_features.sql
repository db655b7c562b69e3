WITH manifest AS {{cleaned_passengers}},
filled AS (
    SELECT passenger_id, coalesce(age, median(age) OVER ()) AS age,
           coalesce(fare, median(fare) OVER ()) AS fare,
           coalesce(embarked, (SELECT embarked FROM manifest WHERE embarked IS NOT NULL
                               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS embarked,
           regexp_extract(full_name, ',[{{space}}]*([^.]+)\.', 1) AS spelt,
           sib_sp::BIGINT + parch + 1 AS family_size
    FROM manifest
)
SELECT passenger_id, age, fare, embarked,
       CASE WHEN spelt IN ('Mr', 'Mrs', 'Miss', 'Master') THEN spelt WHEN spelt IN ('Mlle', 'Ms') THEN 'Miss'
            WHEN spelt = 'Mme' THEN 'Mrs' ELSE 'Rare' END AS title,
       family_size,
       CASE WHEN family_size = 1 THEN 'alone' WHEN family_size <= 4 THEN 'small'
            ELSE 'large' END AS family_group,
       CASE WHEN age <= 0 THEN NULL WHEN age <= 12 THEN 'child' WHEN age <= 18 THEN 'teen'
            WHEN age <= 35 THEN 'young' WHEN age <= 60 THEN 'middle'
            WHEN age <= 100 THEN 'senior' END AS age_band,
       1 + (q[1] < fare)::INTEGER + (q[2] < fare)::INTEGER + (q[3] < fare)::INTEGER AS fare_band
FROM filled, (SELECT quantile_cont(fare, [0.25, 0.5, 0.75]) AS q FROM filled)
