-- Reading counts, averages and temperature range per pond and day.
SELECT pond_id, CAST(created_at AS DATE) AS day, count(*) AS readings,
       avg(temp_c) AS avg_temp_c, avg(ph) AS avg_ph,
       avg(dissolved_oxygen_g_ml) AS avg_dissolved_oxygen_g_ml, avg(ammonia_g_ml) AS avg_ammonia_g_ml,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM ({_pond_readings})
WHERE pond_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
