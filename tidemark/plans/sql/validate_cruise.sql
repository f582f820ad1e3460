-- Cruise rows marked accepted or rejected; the ship must be an accepted ship.
WITH ship_src AS (SELECT *, row_number() OVER () AS pos FROM ship),
ship_checked AS (
  SELECT *, list_filter([
    CASE WHEN ship_id IS NULL THEN 'x' END, CASE WHEN ship_name IS NULL THEN 'x' END,
    CASE WHEN ship_capacity IS NULL THEN 'x' END, CASE WHEN ship_stars IS NULL THEN 'x' END,
    CASE WHEN length(ship_name) > 100 THEN 'x' END], lambda x: x IS NOT NULL) AS v
  FROM ship_src),
ship_ok AS (
  SELECT DISTINCT c.ship_id FROM ship_checked c
  WHERE len(c.v) = 0 AND c.pos = (SELECT min(pos) FROM ship_checked d WHERE d.ship_id = c.ship_id AND len(d.v) = 0)),
cruise_src AS (SELECT *, row_number() OVER () AS pos FROM cruise),
cruise_checked AS (
  SELECT s.*, list_filter([
    CASE WHEN s.cruise_id IS NULL THEN 'not_null:cruise_id' END,
    CASE WHEN s.cruise_name IS NULL THEN 'not_null:cruise_name' END,
    CASE WHEN s.cruise_category IS NULL THEN 'not_null:cruise_category' END,
    CASE WHEN s.departure_date IS NULL THEN 'not_null:departure_date' END,
    CASE WHEN s.arrival_date IS NULL THEN 'not_null:arrival_date' END,
    CASE WHEN s.ship_id IS NULL THEN 'not_null:ship_id' END,
    CASE WHEN length(s.cruise_name) > 100 THEN 'too_long:cruise_name' END,
    CASE WHEN length(s.cruise_category) > 100 THEN 'too_long:cruise_category' END,
    CASE WHEN s.ship_id IS NOT NULL AND s.ship_id NOT IN (SELECT ship_id FROM ship_ok) THEN 'missing_parent:ship_id' END
  ], lambda x: x IS NOT NULL) AS v
  FROM cruise_src s),
cruise_firsts AS (SELECT cruise_id, min(pos) AS first_pos FROM cruise_checked WHERE len(v) = 0 GROUP BY cruise_id),
cruise_final AS (
  SELECT c.*, list_sort(list_concat(c.v, CASE WHEN f.first_pos < c.pos THEN ['duplicate_key'] ELSE [] END)) AS violations
  FROM cruise_checked c LEFT JOIN cruise_firsts f ON c.cruise_id = f.cruise_id),
cruise_ok AS (SELECT DISTINCT cruise_id FROM cruise_final WHERE len(violations) = 0)
SELECT cruise_id, cruise_name, cruise_category, departure_date, arrival_date, ship_id,
       len(violations) = 0 AS accepted, violations
FROM cruise_final
