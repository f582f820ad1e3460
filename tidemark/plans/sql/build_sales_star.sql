-- The initial sales fact: one row per accepted ticket naming both its cruise and passenger.
WITH {_star_tables}
SELECT fact_id, ticket_id, sales_date, date_dim_id, cruise_dim_id, passenger_dim_id, ticket_dim_id,
       ticket_revenue
FROM fact
