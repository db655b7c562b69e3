-- The strings in a JSON array joined by spaces; null if that is empty.
nullif(array_to_string([item ->> '$' FOR item IN {{elements|ARG}} IF json_type(item) = 'VARCHAR'], ' '), '')
