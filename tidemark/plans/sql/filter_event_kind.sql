-- Feed lines of the message kind.
SELECT line_id, batch_no, kind, data FROM page_event_lines WHERE kind = 'message'
