-- First load of the passenger dimension.
WITH {_star_tables}
SELECT * FROM pdim
