-- Typed pond readings by position.
SELECT line_id, pond_id, created_at, entry_id, temp_c, turbidity_ntu, dissolved_oxygen_g_ml, ph,
       ammonia_g_ml, nitrate_g_ml, population, fish_length_cm, fish_weight_g
FROM ({_pond_readings})
