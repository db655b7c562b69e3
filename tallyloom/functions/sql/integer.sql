-- A JSON value if it is an integer within 64 bits, else null.
(CASE WHEN json_type(ARG) IN ('BIGINT', 'UBIGINT') THEN try_cast((ARG) ->> '$' AS BIGINT) END)
