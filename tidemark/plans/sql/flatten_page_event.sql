-- Kept messages as flat eight-field records.
SELECT line_id, database, domain, stream, timestamp, page_title, user_text, user_is_bot, comment
FROM ({_flat_events})
