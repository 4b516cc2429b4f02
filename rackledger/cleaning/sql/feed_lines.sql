WITH unmarked AS (
    SELECT *, regexp_replace(line_text, '^\x{FEFF}', '') AS line FROM usage_feed
), split AS (
    SELECT *, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] AS fields
    FROM unmarked
)
SELECT line_id, delivery_id, received_at,
    CASE
        WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
        WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*)){16}') THEN 'malformed'
        WHEN fields[1] = 'usage_record_id' THEN 'header'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', fields, NULL) AS f
FROM split
