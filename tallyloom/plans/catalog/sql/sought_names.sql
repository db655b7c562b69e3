-- The match keys of the co-authors in a text.
[{{match_key|piece}} FOR piece IN regexp_split_to_array(coalesce(ARG, ''), '[/,，、&和及等]')]
