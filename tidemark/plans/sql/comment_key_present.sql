-- Whether each JSON-object line has a top-level comment key.
SELECT line_id, list_contains(json_keys(data), 'comment') AS comment FROM ({_json_object_lines})
