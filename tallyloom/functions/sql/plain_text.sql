-- Markup with its entities decoded, its tags made spaces and its white space tidied.
{{tidy|regexp_replace({{decode_entities|ARG}}, '<[^>]+>', ' ', 'g')}}
