-- Crew size and wage cost of each accepted cruise.
WITH vs AS ({validate_ship}), vc AS ({validate_cruise}), vm AS ({validate_crew_member}),
     vl AS ({validate_cruise_crew}),
per_cruise AS (
  SELECT l.cruise_id, count(*) AS crew, sum(m.wage_per_hour * m.daily_hours) AS daily_cost
  FROM vl l JOIN vm m ON l.staff_id = m.staff_id AND m.accepted
  WHERE l.accepted GROUP BY ALL)
SELECT c.cruise_id, coalesce(p.crew, 0) AS crew,
       CAST(coalesce(p.daily_cost, 0) AS DECIMAL(20,2)) AS daily_cost,
       CAST(datediff('day', c.departure_date, c.arrival_date) AS INT) AS cruise_days,
       CAST(CAST(coalesce(p.daily_cost, 0) AS DECIMAL(20,2)) * datediff('day', c.departure_date, c.arrival_date) AS DECIMAL(22,2)) AS crew_cost
FROM vc c LEFT JOIN per_cruise p ON c.cruise_id = p.cruise_id
WHERE c.accepted
