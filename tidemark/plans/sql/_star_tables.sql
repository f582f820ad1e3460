-- The validated booking tables and the initial star, as common table expressions.
vs AS ({validate_ship}),
vc AS ({validate_cruise}),
vp AS ({validate_passenger}),
vt AS ({validate_ticket}),
acc_t AS (SELECT * FROM vt WHERE accepted),
cal_start AS (SELECT min(created_at) AS d0 FROM acc_t),
calendar AS (
  SELECT CAST(d AS DATE) AS sales_date,
         CAST(datediff('day', (SELECT d0 FROM cal_start), CAST(d AS DATE)) + 1 AS INT) AS date_dim_id,
         CAST(year(d) AS INT) AS sales_year, CAST(quarter(d) AS INT) AS sales_quarter,
         CAST(month(d) AS INT) AS sales_month, CAST(day(d) AS INT) AS sales_day
  FROM (SELECT unnest(generate_series((SELECT min(created_at) FROM acc_t)::TIMESTAMP,
                                      (SELECT max(created_at) FROM acc_t)::TIMESTAMP,
                                      INTERVAL 1 DAY)) AS d)),
cdim AS (
  SELECT row_number() OVER (ORDER BY c.cruise_id) AS cruise_dim_id, c.cruise_id,
         CAST(NULL AS DATE) AS date_from, CAST(NULL AS DATE) AS date_to,
         c.cruise_name, c.cruise_category, c.departure_date, c.arrival_date, c.ship_id,
         s.ship_capacity, s.ship_stars
  FROM vc c JOIN vs s ON c.ship_id = s.ship_id AND s.accepted
  WHERE c.accepted),
pdim AS (
  SELECT row_number() OVER (ORDER BY passenger_id) AS passenger_dim_id, passenger_id,
         CAST(NULL AS DATE) AS date_from, CAST(NULL AS DATE) AS date_to,
         passenger_name, passenger_surname, passenger_country, passenger_age,
         passenger_gender, passenger_class
  FROM vp WHERE accepted),
tdim AS (
  SELECT row_number() OVER (ORDER BY ticket_id) AS ticket_dim_id, ticket_id, cruise_id, passenger_id,
         CAST(NULL AS DATE) AS date_from, CAST(NULL AS DATE) AS date_to, ticket_category,
         CAST(ticket_price AS DECIMAL(10,2)) AS ticket_price, created_at
  FROM acc_t WHERE cruise_id IS NOT NULL AND passenger_id IS NOT NULL),
fact AS (
  SELECT row_number() OVER (ORDER BY t.ticket_id) AS fact_id, t.ticket_id, t.created_at AS sales_date,
         CAST(datediff('day', (SELECT d0 FROM cal_start), t.created_at) + 1 AS INT) AS date_dim_id,
         c.cruise_dim_id, p.passenger_dim_id, t.ticket_dim_id, t.ticket_price AS ticket_revenue
  FROM tdim t JOIN cdim c ON t.cruise_id = c.cruise_id JOIN pdim p ON t.passenger_id = p.passenger_id)
