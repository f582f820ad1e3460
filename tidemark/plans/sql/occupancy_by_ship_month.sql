-- Cruises, seats, tickets and load factor per ship and departure month.
WITH {_star_tables},
sold AS (SELECT cruise_dim_id, count(*) AS n FROM fact GROUP BY ALL)
SELECT c.ship_id, CAST(year(c.departure_date) AS INT) AS departure_year,
       CAST(month(c.departure_date) AS INT) AS departure_month, count(*) AS cruises,
       CAST(sum(c.ship_capacity) AS BIGINT) AS seats, CAST(sum(coalesce(s.n, 0)) AS BIGINT) AS tickets,
       CASE WHEN sum(c.ship_capacity) > 0 THEN sum(coalesce(s.n, 0)) / sum(c.ship_capacity) END AS load_factor
FROM cdim c LEFT JOIN sold s USING (cruise_dim_id)
GROUP BY ALL
