-- Current readings: valid rows, one per (engine_id, cycle), latest arrival first, ties by smallest measurements.
WITH valid AS (
  SELECT * FROM engine_readings
  WHERE engine_id > 0 AND cycle > 0
    AND op1 IS NOT NULL AND NOT isnan(op1)
    AND op2 IS NOT NULL AND NOT isnan(op2)
    AND op3 IS NOT NULL AND NOT isnan(op3)
    AND s1 IS NOT NULL AND NOT isnan(s1)
    AND s2 IS NOT NULL AND NOT isnan(s2)
    AND s3 IS NOT NULL AND NOT isnan(s3)
    AND s4 IS NOT NULL AND NOT isnan(s4)
    AND s5 IS NOT NULL AND NOT isnan(s5)
    AND s6 IS NOT NULL AND NOT isnan(s6)
    AND s7 IS NOT NULL AND NOT isnan(s7)
    AND s8 IS NOT NULL AND NOT isnan(s8)
    AND s9 IS NOT NULL AND NOT isnan(s9)
    AND s10 IS NOT NULL AND NOT isnan(s10)
    AND s11 IS NOT NULL AND NOT isnan(s11)
    AND s12 IS NOT NULL AND NOT isnan(s12)
    AND s13 IS NOT NULL AND NOT isnan(s13)
    AND s14 IS NOT NULL AND NOT isnan(s14)
    AND s15 IS NOT NULL AND NOT isnan(s15)
    AND s16 IS NOT NULL AND NOT isnan(s16)
    AND s17 IS NOT NULL AND NOT isnan(s17)
    AND s18 IS NOT NULL AND NOT isnan(s18)
    AND s19 IS NOT NULL AND NOT isnan(s19)
    AND s20 IS NOT NULL AND NOT isnan(s20)
    AND s21 IS NOT NULL AND NOT isnan(s21)
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC, op1, op2, op3, s1, s2, s3, s4, s5, s6, s7, s8, s9, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21) AS rn
    FROM valid)
  WHERE rn = 1
),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY cycle) AS pos,
         max(cycle) OVER (PARTITION BY engine_id) AS last_cycle
  FROM cur
)
SELECT engine_id, cycle,
       lag(s2, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s2_lag_1,
       lag(s2, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s2_lag_3,
       lag(s2, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s2_lag_5,
       lag(s2, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s2_lag_10,
       lag(s3, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s3_lag_1,
       lag(s3, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s3_lag_3,
       lag(s3, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s3_lag_5,
       lag(s3, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s3_lag_10,
       lag(s4, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s4_lag_1,
       lag(s4, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s4_lag_3,
       lag(s4, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s4_lag_5,
       lag(s4, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s4_lag_10,
       lag(s7, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s7_lag_1,
       lag(s7, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s7_lag_3,
       lag(s7, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s7_lag_5,
       lag(s7, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s7_lag_10,
       lag(s8, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s8_lag_1,
       lag(s8, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s8_lag_3,
       lag(s8, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s8_lag_5,
       lag(s8, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s8_lag_10,
       lag(s9, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s9_lag_1,
       lag(s9, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s9_lag_3,
       lag(s9, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s9_lag_5,
       lag(s9, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s9_lag_10,
       lag(s11, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s11_lag_1,
       lag(s11, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s11_lag_3,
       lag(s11, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s11_lag_5,
       lag(s11, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s11_lag_10,
       lag(s12, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s12_lag_1,
       lag(s12, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s12_lag_3,
       lag(s12, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s12_lag_5,
       lag(s12, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s12_lag_10,
       lag(s13, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s13_lag_1,
       lag(s13, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s13_lag_3,
       lag(s13, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s13_lag_5,
       lag(s13, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s13_lag_10,
       lag(s14, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s14_lag_1,
       lag(s14, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s14_lag_3,
       lag(s14, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s14_lag_5,
       lag(s14, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s14_lag_10,
       lag(s15, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s15_lag_1,
       lag(s15, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s15_lag_3,
       lag(s15, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s15_lag_5,
       lag(s15, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s15_lag_10,
       lag(s17, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s17_lag_1,
       lag(s17, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s17_lag_3,
       lag(s17, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s17_lag_5,
       lag(s17, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s17_lag_10,
       lag(s20, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s20_lag_1,
       lag(s20, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s20_lag_3,
       lag(s20, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s20_lag_5,
       lag(s20, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s20_lag_10,
       lag(s21, 1) OVER (PARTITION BY engine_id ORDER BY cycle) AS s21_lag_1,
       lag(s21, 3) OVER (PARTITION BY engine_id ORDER BY cycle) AS s21_lag_3,
       lag(s21, 5) OVER (PARTITION BY engine_id ORDER BY cycle) AS s21_lag_5,
       lag(s21, 10) OVER (PARTITION BY engine_id ORDER BY cycle) AS s21_lag_10
FROM seq
