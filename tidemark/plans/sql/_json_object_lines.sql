-- Feed lines whose data is a JSON object.
SELECT * FROM page_event_lines WHERE coalesce(try(json_type(data)) = 'OBJECT', false)
