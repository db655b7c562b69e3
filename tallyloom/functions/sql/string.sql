-- A JSON value if it is a string, else null.
(CASE WHEN json_type(ARG) = 'VARCHAR' THEN (ARG) ->> '$' END)
