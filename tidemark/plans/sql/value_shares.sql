-- Count and share of each value of the ticket category and sale date columns.
WITH pairs AS (
  SELECT 'ticket_category' AS column_name, ticket_category AS value FROM ticket
  UNION ALL SELECT 'created_at', strftime(created_at, '%Y-%m-%d') FROM ticket),
counts AS (SELECT column_name, value, count(*) AS count FROM pairs WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count,
       printf('%.2f', (count / sum(count) OVER (PARTITION BY column_name)) * 100) || '%' AS share
FROM counts
