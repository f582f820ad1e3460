-- Ships marked accepted or rejected, with sorted rule names.
WITH src AS (SELECT *, row_number() OVER () AS pos FROM ship),
checked AS (
  SELECT *, list_filter([
    CASE WHEN ship_id IS NULL THEN 'not_null:ship_id' END,
    CASE WHEN ship_name IS NULL THEN 'not_null:ship_name' END,
    CASE WHEN ship_capacity IS NULL THEN 'not_null:ship_capacity' END,
    CASE WHEN ship_stars IS NULL THEN 'not_null:ship_stars' END,
    CASE WHEN length(ship_name) > 100 THEN 'too_long:ship_name' END], lambda x: x IS NOT NULL) AS v
  FROM src),
firsts AS (SELECT ship_id, min(pos) AS first_pos FROM checked WHERE len(v) = 0 GROUP BY ship_id),
final AS (
  SELECT c.*, list_sort(list_concat(c.v, CASE WHEN f.first_pos < c.pos THEN ['duplicate_key'] ELSE [] END)) AS violations
  FROM checked c LEFT JOIN firsts f ON c.ship_id = f.ship_id)
SELECT ship_id, ship_name, ship_capacity, ship_stars, len(violations) = 0 AS accepted, violations FROM final
