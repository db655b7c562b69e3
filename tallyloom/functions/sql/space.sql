-- The members of a regex class for Unicode white space.
\t-\r\x{85}\p{Z}
