-- Value counts of passenger columns with at most 20 distinct values, ranked by frequency.
SELECT column_name, value, count, n_distinct, non_null,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS INT) AS rank
FROM (SELECT *, count(*) OVER (PARTITION BY column_name) AS n_distinct,
             sum(count) OVER (PARTITION BY column_name) AS non_null
      FROM ({_passenger_value_counts}))
WHERE n_distinct <= 20
