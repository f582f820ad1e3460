-- Ticket rows and amounts per month: all, rejected, accepted without a reference, and loaded.
WITH {_star_tables},
source AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS sales_month, coalesce(ticket_price, 0) AS price,
         NOT accepted AS rejected, accepted AND (cruise_id IS NULL OR passenger_id IS NULL) AS unassigned
  FROM vt),
loaded AS (
  SELECT CAST(date_trunc('month', sales_date) AS DATE) AS sales_month, count(*) AS n, sum(ticket_revenue) AS revenue
  FROM fact GROUP BY 1)
SELECT s.sales_month, count(*) AS source_rows, CAST(sum(price) AS DECIMAL(22,2)) AS source_amount,
       count(*) FILTER (rejected) AS rejected_rows,
       CAST(coalesce(sum(price) FILTER (rejected), 0) AS DECIMAL(22,2)) AS rejected_amount,
       count(*) FILTER (unassigned) AS unassigned_rows,
       CAST(coalesce(sum(price) FILTER (unassigned), 0) AS DECIMAL(22,2)) AS unassigned_amount,
       coalesce(any_value(l.n), 0) AS fact_rows, CAST(coalesce(any_value(l.revenue), 0) AS DECIMAL(22,2)) AS fact_revenue
FROM source s LEFT JOIN loaded l ON s.sales_month = l.sales_month
GROUP BY s.sales_month
