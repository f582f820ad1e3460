-- Kept messages as flat records, with line id and arrival batch.
SELECT line_id, batch_no,
       json_extract_string(data, '$.database') AS database,
       json_extract_string(data, '$.meta.domain') AS domain,
       json_extract_string(data, '$.meta.stream') AS stream,
       CASE WHEN regexp_full_match(json_extract_string(data, '$.meta.dt'),
                                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
            THEN timezone('UTC', CAST(json_extract_string(data, '$.meta.dt') AS TIMESTAMPTZ)) END AS timestamp,
       json_extract_string(data, '$.page_title') AS page_title,
       json_extract_string(data, '$.performer.user_text') AS user_text,
       CASE WHEN json_type(data, '$.performer.user_is_bot') = 'BOOLEAN'
            THEN CAST(json_extract(data, '$.performer.user_is_bot') AS BOOLEAN) END AS user_is_bot,
       list_contains(json_keys(data), 'comment') AS comment
FROM ({_json_object_lines})
WHERE kind = 'message' AND json_extract_string(data, '$.meta.domain') IS DISTINCT FROM 'canary'
