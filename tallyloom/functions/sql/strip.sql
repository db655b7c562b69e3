-- Text without white space at its ends.
regexp_replace(ARG, '^[{{space}}]+|[{{space}}]+$', '', 'g')
