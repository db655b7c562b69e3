-- The finite ASCII decimal number that a text spells, else null.
(CASE WHEN regexp_full_match(ARG, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      THEN {{finite|try_cast(ARG AS DOUBLE)}} END)
