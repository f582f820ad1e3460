-- Distinct non-null values of every ticket column.
SELECT * FROM (VALUES
  ('ticket_id', (SELECT count(DISTINCT ticket_id) FROM ticket)),
  ('cruise_id', (SELECT count(DISTINCT cruise_id) FROM ticket)),
  ('passenger_id', (SELECT count(DISTINCT passenger_id) FROM ticket)),
  ('ticket_price', (SELECT count(DISTINCT ticket_price) FROM ticket)),
  ('ticket_category', (SELECT count(DISTINCT ticket_category) FROM ticket)),
  ('created_at', (SELECT count(DISTINCT created_at) FROM ticket))) AS t(column_name, n_distinct)
