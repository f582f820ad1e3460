-- Tickets and revenue by sale year, quarter and cruise category.
WITH {_star_tables}
SELECT k.sales_year, k.sales_quarter, c.cruise_category, count(*) AS tickets,
       CAST(sum(f.ticket_revenue) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN calendar k USING (date_dim_id) JOIN cdim c USING (cruise_dim_id)
GROUP BY ALL
