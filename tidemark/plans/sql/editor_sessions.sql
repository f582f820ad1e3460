-- Runs of an editor's events that come less than 30 minutes after one another.
WITH events AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY user_text ORDER BY timestamp) AS before
  FROM ({_first_events}) WHERE user_text IS NOT NULL AND timestamp IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR timestamp - before >= INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_text ORDER BY timestamp) AS session
  FROM events)
SELECT user_text, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       count(*) FILTER (stream = 'page-create') AS pages_created, count(*) FILTER (stream = 'page-delete') AS pages_deleted,
       count(DISTINCT domain) AS domains
FROM numbered GROUP BY user_text, session
