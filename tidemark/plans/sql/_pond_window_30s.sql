-- Readings with a time, with the start of their 30-second window.
SELECT *, to_timestamp(floor(epoch(created_at) / 30) * 30)::TIMESTAMP AS start
FROM ({_pond_readings}) WHERE created_at IS NOT NULL
