-- Text as JSON, or null if it is not valid.
(CASE WHEN json_valid(ARG) THEN ARG END)::JSON
