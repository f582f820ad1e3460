-- Flat page-event records without line id, as the CSV archive holds them.
SELECT database, domain, stream, timestamp, page_title, user_text, user_is_bot, comment
FROM ({_flat_events})
