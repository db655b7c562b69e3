-- The real instant named by text like 2025-01-31T08:00:00.000Z, else null.
(CASE WHEN regexp_full_match(ARG, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
      THEN try_cast(left(ARG, 23) AS TIMESTAMP) END)
