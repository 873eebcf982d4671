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
       avg(s2) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s2_rmean_5,
       avg(s2) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s2_rmean_10,
       avg(s3) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s3_rmean_5,
       avg(s3) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s3_rmean_10,
       avg(s4) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s4_rmean_5,
       avg(s4) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s4_rmean_10,
       avg(s7) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s7_rmean_5,
       avg(s7) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s7_rmean_10,
       avg(s8) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s8_rmean_5,
       avg(s8) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s8_rmean_10,
       avg(s9) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s9_rmean_5,
       avg(s9) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s9_rmean_10,
       avg(s11) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s11_rmean_5,
       avg(s11) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s11_rmean_10,
       avg(s12) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s12_rmean_5,
       avg(s12) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s12_rmean_10,
       avg(s13) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s13_rmean_5,
       avg(s13) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s13_rmean_10,
       avg(s14) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s14_rmean_5,
       avg(s14) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s14_rmean_10,
       avg(s15) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s15_rmean_5,
       avg(s15) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s15_rmean_10,
       avg(s17) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s17_rmean_5,
       avg(s17) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s17_rmean_10,
       avg(s20) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s20_rmean_5,
       avg(s20) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s20_rmean_10,
       avg(s21) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s21_rmean_5,
       avg(s21) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s21_rmean_10
FROM seq
