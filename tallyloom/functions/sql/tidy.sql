-- Text with each run of white space as one space, and none at its ends.
trim(regexp_replace(ARG, '[{{space}}]+', ' ', 'g'), ' ')
