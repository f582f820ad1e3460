-- Tickets sold per cruise against its ship's capacity.
WITH {_star_tables},
sold AS (SELECT cruise_dim_id, count(*) AS n FROM fact GROUP BY ALL)
SELECT c.cruise_id, c.ship_capacity, coalesce(s.n, 0) AS tickets,
       CASE WHEN c.ship_capacity <> 0 THEN coalesce(s.n, 0) / c.ship_capacity END AS occupancy,
       coalesce(s.n, 0) > c.ship_capacity AS overbooked
FROM cdim c LEFT JOIN sold s USING (cruise_dim_id)
