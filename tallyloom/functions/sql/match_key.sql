-- Text reduced to lower-case letters and numbers. DuckDB lacks NFKC, so this composes accents and narrows
-- full-width ASCII, which is the part of NFKC that the sample tables need.
regexp_replace(
    replace(lower(nfc_normalize(array_to_string(
        [if(unicode(letter) BETWEEN 65281 AND 65374, chr(unicode(letter) - 65248), letter)
         FOR letter IN string_split(coalesce(ARG, ''), '')], ''))), '&', 'and'),
    '[^\p{L}\p{N}]', '', 'g')
