-- Year, month, day and quarter of each distinct ticket sale date.
SELECT DISTINCT created_at AS sales_date, CAST(year(created_at) AS INT) AS sales_year,
       CAST(month(created_at) AS INT) AS sales_month, CAST(day(created_at) AS INT) AS sales_day,
       CAST((month(created_at) - 1) // 3 + 1 AS INT) AS sales_quarter
FROM ticket WHERE created_at IS NOT NULL
