-- Typed pond readings with line id and arrival batch.
SELECT line_id, batch_no,
  CASE WHEN regexp_full_match(trim(f[1]), '[+-]?\d+') THEN TRY_CAST(trim(f[1]) AS INTEGER)
       WHEN regexp_full_match(trim(f[1]), '[+-]?(\d+\.\d*|\.\d+)') THEN TRY_CAST(trunc(TRY_CAST(trim(f[1]) AS DECIMAL(38,10))) AS INTEGER) END AS pond_id,
  CASE WHEN regexp_full_match(trim(f[2]), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
       THEN try_strptime(replace(trim(f[2]), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at,
  CASE WHEN regexp_full_match(trim(f[3]), '[+-]?\d+') THEN TRY_CAST(trim(f[3]) AS INTEGER)
       WHEN regexp_full_match(trim(f[3]), '[+-]?(\d+\.\d*|\.\d+)') THEN TRY_CAST(trunc(TRY_CAST(trim(f[3]) AS DECIMAL(38,10))) AS INTEGER) END AS entry_id,
  TRY_CAST(trim(f[4]) AS FLOAT) AS temp_c,
  CASE WHEN regexp_full_match(trim(f[5]), '[+-]?\d+') THEN TRY_CAST(trim(f[5]) AS INTEGER)
       WHEN regexp_full_match(trim(f[5]), '[+-]?(\d+\.\d*|\.\d+)') THEN TRY_CAST(trunc(TRY_CAST(trim(f[5]) AS DECIMAL(38,10))) AS INTEGER) END AS turbidity_ntu,
  TRY_CAST(trim(f[6]) AS FLOAT) AS dissolved_oxygen_g_ml,
  TRY_CAST(trim(f[7]) AS FLOAT) AS ph,
  TRY_CAST(trim(f[8]) AS FLOAT) AS ammonia_g_ml,
  TRY_CAST(trim(f[9]) AS FLOAT) AS nitrate_g_ml,
  CASE WHEN regexp_full_match(trim(f[10]), '[+-]?\d+') THEN TRY_CAST(trim(f[10]) AS INTEGER)
       WHEN regexp_full_match(trim(f[10]), '[+-]?(\d+\.\d*|\.\d+)') THEN TRY_CAST(trunc(TRY_CAST(trim(f[10]) AS DECIMAL(38,10))) AS INTEGER) END AS population,
  TRY_CAST(trim(f[11]) AS FLOAT) AS fish_length_cm,
  TRY_CAST(trim(f[12]) AS FLOAT) AS fish_weight_g
FROM (SELECT line_id, batch_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
      FROM pond_lines WHERE line_no <> 0)
