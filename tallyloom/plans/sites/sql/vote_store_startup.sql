WITH judged AS {{started_sites}},
mentions AS (
    SELECT site_id, unnest(json_keys(counters)) AS book_id, unnest(counters -> '$.*') AS n FROM judged
    UNION ALL SELECT site_id, unnest(books ->> '$[*].id'), '0'::JSON FROM judged
)
SELECT judged.site_id, book_id, status, max(try_cast(n AS BIGINT)) AS votes
FROM judged LEFT JOIN mentions ON judged.site_id = mentions.site_id AND status NOT LIKE 'bad%'
GROUP BY ALL
