-- JSON-object lines whose domain is not exactly the test-traffic marker.
SELECT line_id, domain
FROM (SELECT line_id, json_extract_string(data, '$.meta.domain') AS domain FROM ({_json_object_lines}))
WHERE domain IS DISTINCT FROM 'canary'
