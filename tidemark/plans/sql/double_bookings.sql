-- Pairs of cruises that sail at the same time and share a ship, crew member or passenger.
WITH vc AS ({validate_cruise}), vl AS ({validate_cruise_crew}), vt AS ({validate_ticket}),
cruises AS (SELECT * FROM vc WHERE accepted AND arrival_date > departure_date),
assigned AS (
  SELECT 'ship' AS resource, ship_id AS resource_id, cruise_id FROM cruises
  UNION SELECT 'crew', staff_id, cruise_id FROM vl WHERE accepted
  UNION SELECT 'passenger', passenger_id, cruise_id FROM vt WHERE accepted),
dated AS (SELECT a.*, c.departure_date, c.arrival_date FROM assigned a JOIN cruises c USING (cruise_id))
SELECT a.resource, a.resource_id, a.cruise_id AS first_cruise_id, b.cruise_id AS second_cruise_id,
       greatest(a.departure_date, b.departure_date) AS overlap_from, least(a.arrival_date, b.arrival_date) AS overlap_to
FROM dated a JOIN dated b ON a.resource = b.resource AND a.resource_id = b.resource_id
 AND (a.departure_date, a.cruise_id) < (b.departure_date, b.cruise_id)
 AND a.departure_date < b.arrival_date AND b.departure_date < a.arrival_date
