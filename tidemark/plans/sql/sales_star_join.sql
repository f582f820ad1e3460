-- Every fact row with its calendar, cruise, passenger and ticket attributes.
WITH {_star_tables}
SELECT f.fact_id, f.ticket_revenue, k.sales_year, k.sales_quarter, k.sales_month, c.cruise_category,
       c.ship_stars, p.passenger_country, p.passenger_class, t.ticket_category
FROM fact f JOIN calendar k USING (date_dim_id) JOIN cdim c USING (cruise_dim_id)
     JOIN pdim p USING (passenger_dim_id) JOIN tdim t USING (ticket_dim_id)
