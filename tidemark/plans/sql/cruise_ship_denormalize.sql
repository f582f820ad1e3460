-- Cruise rows with their ship's capacity and stars.
SELECT c.cruise_id, c.cruise_name, c.cruise_category, c.departure_date, c.arrival_date, c.ship_id,
       s.ship_capacity, s.ship_stars
FROM cruise c JOIN ship s ON c.ship_id = s.ship_id
