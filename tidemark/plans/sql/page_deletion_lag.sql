-- Each page creation with the earliest deletion before the page is created again.
WITH events AS (
  SELECT * FROM ({_first_events})
  WHERE database IS NOT NULL AND page_title IS NOT NULL AND timestamp IS NOT NULL),
created AS (
  SELECT c.*, (SELECT min(n.timestamp) FROM events n WHERE n.stream = 'page-create' AND n.database = c.database
               AND n.page_title = c.page_title AND n.timestamp > c.timestamp) AS again
  FROM events c WHERE c.stream = 'page-create'),
paired AS (
  SELECT c.line_id, min(d.timestamp) AS deleted_at
  FROM created c JOIN events d ON d.stream = 'page-delete' AND d.database = c.database AND d.page_title = c.page_title
   AND d.timestamp >= c.timestamp AND (c.again IS NULL OR d.timestamp < c.again)
  GROUP BY c.line_id)
SELECT c.line_id, c.database, c.page_title, c.user_is_bot, c.timestamp AS created_at, p.deleted_at,
       (epoch_us(p.deleted_at) - epoch_us(c.timestamp)) / 1000000.0 AS lifetime_seconds
FROM created c LEFT JOIN paired p USING (line_id)
