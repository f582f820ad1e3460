-- Watermark in force during each arrival batch: latest time of earlier batches minus 15 s.
SELECT batch_no, max(batch_max) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 15 SECOND AS watermark
FROM (SELECT batch_no, max(created_at) AS batch_max FROM ({_pond_readings}) GROUP BY batch_no)
