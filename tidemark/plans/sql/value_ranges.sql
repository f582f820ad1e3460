-- Smallest and largest value of every ticket column, compared in its own type.
SELECT 'ticket_id' AS column_name, CAST(min(ticket_id) AS VARCHAR) AS min_value, CAST(max(ticket_id) AS VARCHAR) AS max_value FROM ticket
UNION ALL SELECT 'cruise_id', CAST(min(cruise_id) AS VARCHAR), CAST(max(cruise_id) AS VARCHAR) FROM ticket
UNION ALL SELECT 'passenger_id', CAST(min(passenger_id) AS VARCHAR), CAST(max(passenger_id) AS VARCHAR) FROM ticket
UNION ALL SELECT 'ticket_price', CAST(min(ticket_price) AS VARCHAR), CAST(max(ticket_price) AS VARCHAR) FROM ticket
UNION ALL SELECT 'ticket_category', min(ticket_category), max(ticket_category) FROM ticket
UNION ALL SELECT 'created_at', strftime(min(created_at), '%Y-%m-%d'), strftime(max(created_at), '%Y-%m-%d') FROM ticket
