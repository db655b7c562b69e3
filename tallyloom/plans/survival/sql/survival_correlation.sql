WITH cases AS (
    SELECT [survived, pclass, f.age, sib_sp, parch, f.fare, family_size] AS v
    FROM ({{passenger_features}}) AS f JOIN passengers USING (passenger_id)
)
{{correlations|['survived', 'pclass', 'age', 'sib_sp', 'parch', 'fare', 'family_size']}}
