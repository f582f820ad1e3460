-- Crew of each cruise.
SELECT DISTINCT l.cruise_id, c.cruise_name, l.staff_id, m.staff_surname, m.staff_position
FROM cruise_crew l JOIN cruise c ON l.cruise_id = c.cruise_id JOIN crew_member m ON l.staff_id = m.staff_id
