-- Events with a time per domain, and those behind the latest time of earlier batches minus 15 s.
WITH flat AS ({_flat_events}),
marks AS (
  SELECT batch_no, max(latest) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 15 SECOND AS watermark
  FROM (SELECT batch_no, max(timestamp) AS latest FROM flat GROUP BY batch_no))
SELECT domain, count(timestamp) AS events, count(*) FILTER (timestamp < watermark) AS late_events,
       CASE WHEN count(timestamp) > 0 THEN count(*) FILTER (timestamp < watermark) / count(timestamp) END AS late_share
FROM flat JOIN marks USING (batch_no) GROUP BY domain
