-- The last successful response of one kind from each address.
(FROM {{responses|ARG}} QUALIFY response_id = max(response_id) OVER (PARTITION BY url))
