-- Ports marked accepted or rejected, with sorted rule names.
WITH src AS (SELECT *, row_number() OVER () AS pos FROM place),
checked AS (
  SELECT *, list_filter([
    CASE WHEN place_id IS NULL THEN 'not_null:place_id' END,
    CASE WHEN place_name IS NULL THEN 'not_null:place_name' END,
    CASE WHEN place_country IS NULL THEN 'not_null:place_country' END,
    CASE WHEN length(place_name) > 100 THEN 'too_long:place_name' END,
    CASE WHEN length(place_country) > 100 THEN 'too_long:place_country' END], lambda x: x IS NOT NULL) AS v
  FROM src),
firsts AS (SELECT place_id, min(pos) AS first_pos FROM checked WHERE len(v) = 0 GROUP BY place_id),
final AS (
  SELECT c.*, list_sort(list_concat(c.v, CASE WHEN f.first_pos < c.pos THEN ['duplicate_key'] ELSE [] END)) AS violations
  FROM checked c LEFT JOIN firsts f ON c.place_id = f.place_id)
SELECT place_id, place_name, place_country, len(violations) = 0 AS accepted, violations FROM final
