-- Runs of entry numbers that a pond skips, with the times on either side.
WITH seen AS (
  SELECT pond_id, CAST(entry_id AS BIGINT) AS n, min(created_at) AS seen_at
  FROM ({_pond_readings}) WHERE pond_id IS NOT NULL AND entry_id IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, lead(n) OVER w AS next_n, lead(seen_at) OVER w AS next_at
  FROM seen WINDOW w AS (PARTITION BY pond_id ORDER BY n))
SELECT pond_id, CAST(n + 1 AS INTEGER) AS first_missing, CAST(next_n - 1 AS INTEGER) AS last_missing,
       next_n - n - 1 AS missing, seen_at AS last_seen_at, next_at AS next_seen_at
FROM steps WHERE next_n > n + 1
