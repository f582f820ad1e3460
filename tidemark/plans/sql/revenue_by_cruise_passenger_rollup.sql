-- Revenue per cruise and passenger, per cruise, and in total.
WITH {_star_tables}
SELECT c.cruise_id, p.passenger_id, CAST(grouping(c.cruise_id) + grouping(p.passenger_id) AS INT) AS level,
       count(*) AS tickets, CAST(sum(f.ticket_revenue) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN cdim c USING (cruise_dim_id) JOIN pdim p USING (passenger_dim_id)
GROUP BY ROLLUP (c.cruise_id, p.passenger_id)
