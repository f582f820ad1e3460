-- Each event once, by its earliest line; events without an id are all kept.
SELECT event_id, line_id, database, domain, stream, timestamp, page_title, user_text, user_is_bot, comment
FROM (SELECT f.*, i.event_id, row_number() OVER (PARTITION BY i.event_id ORDER BY f.batch_no, f.line_id) AS copy
      FROM ({_flat_events}) f
      JOIN (SELECT line_id, json_extract_string(data, '$.meta.id') AS event_id FROM ({_json_object_lines})) i
        USING (line_id))
WHERE copy = 1 OR event_id IS NULL
