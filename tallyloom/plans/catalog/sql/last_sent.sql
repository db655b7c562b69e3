-- An aggregate over a book b joined to its edits e: the last value applied to a field, else the book's own.
coalesce(arg_max(e.ARG, request_id) FILTER (applies AND e.ARG <> ''), any_value(b.ARG)) AS ARG
