-- Rows breaking a reading rule, with the broken columns in table order.
WITH f AS (
  SELECT engine_id, cycle, received_at, list_filter([
      CASE WHEN NOT coalesce(engine_id > 0, false) THEN 'engine_id' END,
      CASE WHEN NOT coalesce(cycle > 0, false) THEN 'cycle' END,
      CASE WHEN op1 IS NULL OR isnan(op1) THEN 'op1' END,
      CASE WHEN op2 IS NULL OR isnan(op2) THEN 'op2' END,
      CASE WHEN op3 IS NULL OR isnan(op3) THEN 'op3' END,
      CASE WHEN s1 IS NULL OR isnan(s1) THEN 's1' END,
      CASE WHEN s2 IS NULL OR isnan(s2) THEN 's2' END,
      CASE WHEN s3 IS NULL OR isnan(s3) THEN 's3' END,
      CASE WHEN s4 IS NULL OR isnan(s4) THEN 's4' END,
      CASE WHEN s5 IS NULL OR isnan(s5) THEN 's5' END,
      CASE WHEN s6 IS NULL OR isnan(s6) THEN 's6' END,
      CASE WHEN s7 IS NULL OR isnan(s7) THEN 's7' END,
      CASE WHEN s8 IS NULL OR isnan(s8) THEN 's8' END,
      CASE WHEN s9 IS NULL OR isnan(s9) THEN 's9' END,
      CASE WHEN s10 IS NULL OR isnan(s10) THEN 's10' END,
      CASE WHEN s11 IS NULL OR isnan(s11) THEN 's11' END,
      CASE WHEN s12 IS NULL OR isnan(s12) THEN 's12' END,
      CASE WHEN s13 IS NULL OR isnan(s13) THEN 's13' END,
      CASE WHEN s14 IS NULL OR isnan(s14) THEN 's14' END,
      CASE WHEN s15 IS NULL OR isnan(s15) THEN 's15' END,
      CASE WHEN s16 IS NULL OR isnan(s16) THEN 's16' END,
      CASE WHEN s17 IS NULL OR isnan(s17) THEN 's17' END,
      CASE WHEN s18 IS NULL OR isnan(s18) THEN 's18' END,
      CASE WHEN s19 IS NULL OR isnan(s19) THEN 's19' END,
      CASE WHEN s20 IS NULL OR isnan(s20) THEN 's20' END,
      CASE WHEN s21 IS NULL OR isnan(s21) THEN 's21' END], lambda x: x IS NOT NULL) AS failed
  FROM engine_readings)
SELECT engine_id, cycle, received_at, failed, len(failed) AS n_failed FROM f WHERE len(failed) > 0
