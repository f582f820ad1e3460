-- Passenger rows marked accepted or rejected, with sorted rule names.
WITH src AS (SELECT *, row_number() OVER () AS pos FROM passenger),
checked AS (
  SELECT *, list_filter([
    CASE WHEN passenger_id IS NULL THEN 'not_null:passenger_id' END,
    CASE WHEN passenger_name IS NULL THEN 'not_null:passenger_name' END,
    CASE WHEN passenger_surname IS NULL THEN 'not_null:passenger_surname' END,
    CASE WHEN passenger_country IS NULL THEN 'not_null:passenger_country' END,
    CASE WHEN passenger_age IS NULL THEN 'not_null:passenger_age' END,
    CASE WHEN passenger_gender IS NULL THEN 'not_null:passenger_gender' END,
    CASE WHEN passenger_class IS NULL THEN 'not_null:passenger_class' END,
    CASE WHEN passenger_gender NOT IN ('M', 'F') THEN 'domain:passenger_gender' END,
    CASE WHEN passenger_class NOT IN ('U', 'M', 'L') THEN 'domain:passenger_class' END,
    CASE WHEN length(passenger_name) > 100 THEN 'too_long:passenger_name' END,
    CASE WHEN length(passenger_surname) > 100 THEN 'too_long:passenger_surname' END,
    CASE WHEN length(passenger_country) > 100 THEN 'too_long:passenger_country' END], lambda x: x IS NOT NULL) AS v
  FROM src),
firsts AS (SELECT passenger_id, min(pos) AS first_pos FROM checked WHERE len(v) = 0 GROUP BY passenger_id),
final AS (
  SELECT c.*, list_sort(list_concat(c.v, CASE WHEN f.first_pos < c.pos THEN ['duplicate_key'] ELSE [] END)) AS violations
  FROM checked c LEFT JOIN firsts f ON c.passenger_id = f.passenger_id)
SELECT passenger_id, passenger_name, passenger_surname, passenger_country, passenger_age,
       passenger_gender, passenger_class, len(violations) = 0 AS accepted, violations
FROM final
