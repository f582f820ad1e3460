-- The warehouse table that holds every page event once.
SELECT * FROM ({_first_events})
