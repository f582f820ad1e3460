-- Tickets, revenue and average price by ship stars and ticket category.
WITH {_star_tables}
SELECT c.ship_stars, t.ticket_category, count(*) AS tickets,
       CAST(sum(f.ticket_revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(f.ticket_revenue) / count(*) AS DOUBLE) AS avg_price
FROM fact f JOIN cdim c USING (cruise_dim_id) JOIN tdim t USING (ticket_dim_id)
GROUP BY ALL
