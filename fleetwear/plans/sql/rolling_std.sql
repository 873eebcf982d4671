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
       coalesce(stddev_samp(s2) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s2_rstd_5,
       coalesce(stddev_samp(s2) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s2_rstd_10,
       coalesce(stddev_samp(s3) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s3_rstd_5,
       coalesce(stddev_samp(s3) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s3_rstd_10,
       coalesce(stddev_samp(s4) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s4_rstd_5,
       coalesce(stddev_samp(s4) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s4_rstd_10,
       coalesce(stddev_samp(s7) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s7_rstd_5,
       coalesce(stddev_samp(s7) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s7_rstd_10,
       coalesce(stddev_samp(s8) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s8_rstd_5,
       coalesce(stddev_samp(s8) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s8_rstd_10,
       coalesce(stddev_samp(s9) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s9_rstd_5,
       coalesce(stddev_samp(s9) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s9_rstd_10,
       coalesce(stddev_samp(s11) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s11_rstd_5,
       coalesce(stddev_samp(s11) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s11_rstd_10,
       coalesce(stddev_samp(s12) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s12_rstd_5,
       coalesce(stddev_samp(s12) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s12_rstd_10,
       coalesce(stddev_samp(s13) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s13_rstd_5,
       coalesce(stddev_samp(s13) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s13_rstd_10,
       coalesce(stddev_samp(s14) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s14_rstd_5,
       coalesce(stddev_samp(s14) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s14_rstd_10,
       coalesce(stddev_samp(s15) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s15_rstd_5,
       coalesce(stddev_samp(s15) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s15_rstd_10,
       coalesce(stddev_samp(s17) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s17_rstd_5,
       coalesce(stddev_samp(s17) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s17_rstd_10,
       coalesce(stddev_samp(s20) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s20_rstd_5,
       coalesce(stddev_samp(s20) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s20_rstd_10,
       coalesce(stddev_samp(s21) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s21_rstd_5,
       coalesce(stddev_samp(s21) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS s21_rstd_10
FROM seq
