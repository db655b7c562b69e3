WITH cells AS (
    SELECT survived, unnest(['title', 'family', 'port', 'fare', 'age']) AS feature,
           unnest([title, family_group, f.embarked, 'q' || fare_band, age_band]) AS label
    FROM ({{passenger_features}}) AS f JOIN passengers USING (passenger_id)
),
listed(feature, labels) AS (
    VALUES ('title', ['Mr', 'Mrs', 'Miss', 'Master', 'Rare']), ('family', ['alone', 'small', 'large']),
           ('port', ['C', 'Q', 'S']), ('fare', ['q1', 'q2', 'q3', 'q4']),
           ('age', ['child', 'teen', 'young', 'middle', 'senior'])
)
SELECT feature, label, label_order::INTEGER AS label_order, count(cells.label) AS n,
       avg(survived) AS survival_rate
FROM (FROM listed, unnest(labels) WITH ORDINALITY AS numbered(label, label_order))
LEFT JOIN cells USING (feature, label) GROUP BY ALL
