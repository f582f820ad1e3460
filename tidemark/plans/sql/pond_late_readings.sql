-- Readings below the watermark in force during their batch.
SELECT r.line_id, r.pond_id, r.created_at, r.batch_no,
       CAST(epoch_us(w.watermark) - epoch_us(r.created_at) AS DOUBLE) / 1e6 AS lag_seconds
FROM ({_pond_readings}) r JOIN ({_pond_watermarks}) w USING (batch_no)
WHERE r.created_at IS NOT NULL AND r.created_at < w.watermark
