-- Low-cardinality passenger columns' values, most frequent first.
SELECT column_name, value, count, rank FROM ({_passenger_low_cardinality})
