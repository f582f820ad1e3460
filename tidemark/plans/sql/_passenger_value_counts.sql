-- Every passenger column unpivoted to text values, counted per value.
SELECT column_name, value, count(*) AS count
FROM (SELECT 'passenger_id' AS column_name, CAST(passenger_id AS VARCHAR) AS value FROM passenger
      UNION ALL SELECT 'passenger_name', passenger_name FROM passenger
      UNION ALL SELECT 'passenger_surname', passenger_surname FROM passenger
      UNION ALL SELECT 'passenger_country', passenger_country FROM passenger
      UNION ALL SELECT 'passenger_age', CAST(passenger_age AS VARCHAR) FROM passenger
      UNION ALL SELECT 'passenger_gender', passenger_gender FROM passenger
      UNION ALL SELECT 'passenger_class', passenger_class FROM passenger)
WHERE value IS NOT NULL
GROUP BY ALL
