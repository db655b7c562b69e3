-- The successful responses of one kind.
(FROM fetched_responses WHERE http_status = 200 AND response_kind = 'ARG')
