WITH entries AS (
    SELECT file_id, saved_at, place::INTEGER AS entry_no,
           [{{strip|coalesce({{string|text}}, '')}}
            FOR text IN json_extract(entry, ['decision', 'predictedOutcome', 'reasoning'])] AS texts,
           if((entry ->> 'reviewAt') IS NULL,
               {{parse_instant|{{string|entry -> 'createdAt'}}}} + INTERVAL 90 DAY,
              {{parse_instant|{{string|entry -> 'reviewAt'}}}}) AS review_at
    FROM {{checked_states}}, unnest({{elements|doc -> 'decisionJournal'}})
        WITH ORDINALITY AS journal(entry, place)
    WHERE status = 'imported'
)
SELECT file_id, entry_no, texts[1] AS decision, review_at,
       ((epoch_us(saved_at) - epoch_us(review_at)) // 86400000000)::INTEGER AS days_overdue
FROM entries WHERE review_at <= saved_at AND list_min([length(text) FOR text IN texts]) > 5
