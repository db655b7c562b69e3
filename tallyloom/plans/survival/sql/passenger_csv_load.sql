WITH records AS (
    SELECT file_id, (place - 1)::INTEGER AS record_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM stored_files,
         unnest([line FOR line IN regexp_extract_all(payload || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1)
                 IF line <> '']) WITH ORDINALITY AS lines(record, place)
    WHERE file_kind = 'passenger_csv' AND place > 1
),
typed AS (
    SELECT file_id, record_no, CASE WHEN len(fields) = 12 THEN fields END AS cells,
           [CASE WHEN regexp_full_match(cell, '[+-]?\d{1,9}') THEN cell::INTEGER END FOR cell IN cells]
               AS whole,
           [{{parse_number|cell}} FOR cell IN cells] AS number
    FROM records
)
SELECT file_id, record_no, whole[1]::BIGINT AS passenger_id, whole[2] AS survived, whole[3] AS pclass,
       cells[4] AS full_name, cells[5] AS sex, number[6] AS age, whole[7] AS sib_sp, whole[8] AS parch,
       cells[9] AS ticket, number[10] AS fare, cells[11] AS cabin, cells[12] AS embarked,
       CASE WHEN cells IS NULL THEN 'field_count'
            WHEN list_count(list_select(cells, [1, 2, 3, 6, 7, 8, 10]))
               > list_count(list_select(whole, [1, 2, 3, 7, 8])) + list_count(list_select(number, [6, 10]))
            THEN 'bad_number' END AS problem
FROM typed
