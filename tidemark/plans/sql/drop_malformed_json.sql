-- Feed lines whose data is a JSON object, unchanged.
SELECT line_id, batch_no, kind, data FROM ({_json_object_lines})
