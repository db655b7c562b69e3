-- The stream ends where a replay of the whole log does.
{{code_lifecycle}}
