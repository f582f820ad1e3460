-- Averages of the five water measures per pond and 30-second window over all readings.
SELECT start, start + INTERVAL 30 SECOND AS "end", pond_id, avg(temp_c) AS avg_temp_c,
       avg(dissolved_oxygen_g_ml) AS avg_dissolved_oxygen_g_ml, avg(ph) AS avg_ph,
       avg(ammonia_g_ml) AS avg_ammonia_g_ml, avg(nitrate_g_ml) AS avg_nitrate_g_ml
FROM ({_pond_window_30s})
GROUP BY ALL
