SELECT file_id, entry_no, {{string|entry -> 'userId'}} AS user_key,
       {{parse_instant|{{string|entry -> 'expiresAt'}}}} AS expires_at,
       {{parse_instant|{{string|entry -> 'usedAt'}}}} AS used_at
FROM {{saved_entries|reset_tokens}}
WHERE expires_at IS NOT NULL
  AND if(coalesce(entry ->> 'usedAt', '') = '', expires_at > saved_at, used_at > saved_at - INTERVAL 24 HOUR)
