-- Each passenger change labelled against the stored passenger version.
WITH {_star_tables}
SELECT u.passenger_id, u.effective_date, timezone('UTC', u.changed_at) AS changed_at, d.passenger_id IS NOT NULL AS passenger_exists,
       d.passenger_dim_id,
       d.passenger_id IS NULL
       OR u.passenger_name IS DISTINCT FROM d.passenger_name
       OR u.passenger_surname IS DISTINCT FROM d.passenger_surname
       OR u.passenger_country IS DISTINCT FROM d.passenger_country
       OR u.passenger_age IS DISTINCT FROM d.passenger_age
       OR u.passenger_gender IS DISTINCT FROM d.passenger_gender
       OR u.passenger_class IS DISTINCT FROM d.passenger_class AS for_update
FROM passenger_update u LEFT JOIN pdim d ON u.passenger_id = d.passenger_id
