-- 30-second averages of on-time readings, for windows closed by the final watermark.
WITH kept AS (
  SELECT r.* FROM ({_pond_window_30s}) r JOIN ({_pond_watermarks}) w USING (batch_no)
  WHERE w.watermark IS NULL OR r.created_at >= w.watermark),
final_mark AS (SELECT max(created_at) - INTERVAL 15 SECOND AS m FROM ({_pond_readings}))
SELECT start, start + INTERVAL 30 SECOND AS "end", pond_id, avg(temp_c) AS avg_temp_c,
       avg(dissolved_oxygen_g_ml) AS avg_dissolved_oxygen_g_ml, avg(ph) AS avg_ph,
       avg(ammonia_g_ml) AS avg_ammonia_g_ml, avg(nitrate_g_ml) AS avg_nitrate_g_ml
FROM kept
WHERE start + INTERVAL 30 SECOND <= (SELECT m FROM final_mark)
GROUP BY ALL
