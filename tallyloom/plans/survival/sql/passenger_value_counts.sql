WITH cells AS (
    SELECT unnest(['title', 'pclass', 'sex', 'embarked']) AS feature,
           unnest([f.title, p.pclass::VARCHAR, p.sex, p.embarked]) AS label
    FROM passengers AS p JOIN ({{passenger_features}}) AS f USING (passenger_id)
)
SELECT feature, label, count(*) AS n FROM cells WHERE label <> '' GROUP BY ALL
