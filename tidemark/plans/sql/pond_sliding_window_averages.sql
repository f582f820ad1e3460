-- Temperature averages per pond over 30-second windows sliding every 10 seconds.
SELECT start, start + INTERVAL 30 SECOND AS "end", pond_id, count(*) AS readings, avg(temp_c) AS avg_temp_c
FROM (SELECT r.pond_id, r.temp_c,
             to_timestamp(floor(epoch(r.created_at) / 10) * 10 - k)::TIMESTAMP AS start
      FROM ({_pond_readings}) r, (SELECT unnest([0, 10, 20]) AS k)
      WHERE r.created_at IS NOT NULL)
GROUP BY ALL
