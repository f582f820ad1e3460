-- Rows in, accepted and rejected per booking source table.
WITH s1 AS ({validate_ship}), s2 AS ({validate_place}), s3 AS ({validate_cruise}),
     s4 AS ({validate_passenger}), s5 AS ({validate_ticket}), s6 AS ({validate_crew_member}),
     s7 AS ({validate_cruise_stop}), s8 AS ({validate_cruise_crew})
SELECT 'ship' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE accepted) AS rows_accepted,
       count(*) FILTER (WHERE NOT accepted) AS rows_rejected FROM s1
UNION ALL SELECT 'place', count(*), count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted) FROM s2
UNION ALL SELECT 'cruise', count(*), count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted) FROM s3
UNION ALL SELECT 'passenger', count(*), count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted) FROM s4
UNION ALL SELECT 'ticket', count(*), count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted) FROM s5
UNION ALL SELECT 'crew_member', count(*), count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted) FROM s6
UNION ALL SELECT 'cruise_stop', count(*), count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted) FROM s7
UNION ALL SELECT 'cruise_crew', count(*), count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted) FROM s8
