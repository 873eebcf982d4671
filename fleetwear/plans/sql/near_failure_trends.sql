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
),
t AS (
  SELECT engine_id, cycle, pos, least(last_cycle - cycle, 125) AS rul,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s2, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s2_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s3, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s3_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s4, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s4_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s7, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s7_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s8, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s8_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s9, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s9_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s11, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s11_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s12, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s12_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s13, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s13_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s14, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s14_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s15, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s15_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s17, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s17_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s20, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s20_trend,
       CASE WHEN count(*) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) < 2 THEN 0 ELSE coalesce(regr_slope(s21, CAST(pos AS DOUBLE)) OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) END AS s21_trend
  FROM seq)
SELECT engine_id, cycle, rul, s2_trend, s3_trend, s4_trend, s7_trend, s8_trend, s9_trend, s11_trend, s12_trend, s13_trend, s14_trend, s15_trend, s17_trend, s20_trend, s21_trend FROM t WHERE pos > 10 AND rul <= 30
