-- Value shares for passenger columns with at most 20 values, else distinct count and range.
WITH totals AS (
  SELECT c.column_name, coalesce(d.n, 0) AS n_distinct
  FROM (VALUES ('passenger_id'), ('passenger_name'), ('passenger_surname'), ('passenger_country'),
               ('passenger_age'), ('passenger_gender'), ('passenger_class')) AS c(column_name)
  LEFT JOIN (SELECT column_name, count(*) AS n FROM ({_passenger_value_counts}) GROUP BY ALL) d
  USING (column_name)),
ranges AS (
  SELECT 'passenger_id' AS column_name, CAST(min(passenger_id) AS VARCHAR) AS min_value, CAST(max(passenger_id) AS VARCHAR) AS max_value FROM passenger
  UNION ALL SELECT 'passenger_name', min(passenger_name), max(passenger_name) FROM passenger
  UNION ALL SELECT 'passenger_surname', min(passenger_surname), max(passenger_surname) FROM passenger
  UNION ALL SELECT 'passenger_country', min(passenger_country), max(passenger_country) FROM passenger
  UNION ALL SELECT 'passenger_age', CAST(min(passenger_age) AS VARCHAR), CAST(max(passenger_age) AS VARCHAR) FROM passenger
  UNION ALL SELECT 'passenger_gender', min(passenger_gender), max(passenger_gender) FROM passenger
  UNION ALL SELECT 'passenger_class', min(passenger_class), max(passenger_class) FROM passenger)
SELECT column_name, 'share' AS kind, n_distinct, value,
       printf('%.2f', (count / non_null) * 100) || '%' AS share, rank,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM ({_passenger_low_cardinality})
UNION ALL
SELECT t.column_name, 'range', t.n_distinct, NULL, NULL, NULL, r.min_value, r.max_value
FROM totals t JOIN ranges r USING (column_name)
WHERE t.n_distinct > 20 OR t.n_distinct = 0
