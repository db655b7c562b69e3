-- A number, or null if it is not finite.
(CASE WHEN isfinite(ARG) THEN ARG END)
