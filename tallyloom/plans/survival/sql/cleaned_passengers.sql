-- The passengers, with empty text and non-finite numbers as null.
(SELECT * REPLACE (
    nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, {{finite|age}} AS age,
    nullif(ticket, '') AS ticket, {{finite|fare}} AS fare, nullif(cabin, '') AS cabin,
    nullif(embarked, '') AS embarked)
 FROM passengers)
