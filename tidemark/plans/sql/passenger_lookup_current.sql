-- Each passenger change paired with the stored open version.
WITH {_star_tables}
SELECT u.passenger_id, timezone('UTC', u.changed_at) AS changed_at, u.passenger_class AS new_class, d.passenger_dim_id,
       d.passenger_class AS stored_class
FROM passenger_update u LEFT JOIN pdim d ON u.passenger_id = d.passenger_id AND d.date_to IS NULL
