-- First load of the ticket dimension.
WITH {_star_tables}
SELECT * FROM tdim
