-- First load of the cruise dimension.
WITH {_star_tables}
SELECT * FROM cdim
