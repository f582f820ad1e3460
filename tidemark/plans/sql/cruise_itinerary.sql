-- Ports of call of each cruise.
SELECT DISTINCT l.cruise_id, c.cruise_name, l.place_id, p.place_name, p.place_country
FROM cruise_stop l JOIN cruise c ON l.cruise_id = c.cruise_id JOIN place p ON l.place_id = p.place_id
