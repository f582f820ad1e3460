-- Revenue with subtotals along year, quarter, month and day, and a grand total.
WITH {_star_tables}
SELECT k.sales_year, k.sales_quarter, k.sales_month, k.sales_day,
       CAST(grouping(k.sales_year) + grouping(k.sales_quarter) + grouping(k.sales_month)
            + grouping(k.sales_day) AS INT) AS level,
       count(*) AS tickets, CAST(sum(f.ticket_revenue) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN calendar k USING (date_dim_id)
GROUP BY ROLLUP (k.sales_year, k.sales_quarter, k.sales_month, k.sales_day)
