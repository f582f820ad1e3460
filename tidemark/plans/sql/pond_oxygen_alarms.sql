-- Alarms open below 4.0 and close at 4.5 or more, by the oxygen averages of 30-second windows.
WITH levels AS (
  SELECT pond_id, start, avg_dissolved_oxygen_g_ml AS level FROM ({pond_window_averages})
  WHERE pond_id IS NOT NULL AND avg_dissolved_oxygen_g_ml IS NOT NULL AND NOT isnan(avg_dissolved_oxygen_g_ml)),
signals AS (
  SELECT *, lag(level) OVER (PARTITION BY pond_id ORDER BY start) AS before FROM levels WHERE level < 4.0 OR level >= 4.5),
alarms AS (
  SELECT s.pond_id, s.start AS opened_at, min(r.start) AS closed_at
  FROM signals s LEFT JOIN signals r ON r.pond_id = s.pond_id AND r.start > s.start AND r.level >= 4.5
  WHERE s.level < 4.0 AND (s.before IS NULL OR s.before >= 4.5) GROUP BY ALL)
SELECT a.pond_id, a.opened_at, a.closed_at, min(l.level) AS lowest_level, count(*) FILTER (l.level < 4.0) AS low_windows
FROM alarms a JOIN levels l ON l.pond_id = a.pond_id AND l.start >= a.opened_at AND (a.closed_at IS NULL OR l.start < a.closed_at)
GROUP BY a.pond_id, a.opened_at, a.closed_at
