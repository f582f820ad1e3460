-- Tickets, distinct buyers and revenue per passenger country.
WITH {_star_tables}
SELECT p.passenger_country, count(*) AS tickets, count(DISTINCT p.passenger_id) AS buyers,
       CAST(sum(f.ticket_revenue) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN pdim p USING (passenger_dim_id)
GROUP BY ALL
