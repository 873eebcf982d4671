-- Largest distance between the cumulative shares of training and scored values, per sensor.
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
accepted AS (
  SELECT * FROM (SELECT DISTINCT ON (request_id) request_id, engine_id, "window" AS w FROM score_requests)
  WHERE engine_id > 0 AND len(w) BETWEEN 1 AND 50
    AND len(list_filter(w, lambda e: e IS NULL OR e.cycle IS NULL OR e.op1 IS NULL OR e.op2 IS NULL OR e.op3 IS NULL OR e.s1 IS NULL OR e.s2 IS NULL OR e.s3 IS NULL OR e.s4 IS NULL OR e.s5 IS NULL OR e.s6 IS NULL OR e.s7 IS NULL OR e.s8 IS NULL OR e.s9 IS NULL OR e.s10 IS NULL OR e.s11 IS NULL OR e.s12 IS NULL OR e.s13 IS NULL OR e.s14 IS NULL OR e.s15 IS NULL OR e.s16 IS NULL OR e.s17 IS NULL OR e.s18 IS NULL OR e.s19 IS NULL OR e.s20 IS NULL OR e.s21 IS NULL OR e.cycle <= 0)) = 0
),
elements AS (SELECT unnest(w) AS e FROM accepted),
trained AS (UNPIVOT (SELECT s2, s3, s4, s7, s8, s9, s11, s12, s13, s14, s15, s17, s20, s21 FROM cur) ON s2, s3, s4, s7, s8, s9, s11, s12, s13, s14, s15, s17, s20, s21 INTO NAME sensor VALUE x),
scored AS (UNPIVOT (SELECT e.s2 AS s2, e.s3 AS s3, e.s4 AS s4, e.s7 AS s7, e.s8 AS s8, e.s9 AS s9, e.s11 AS s11, e.s12 AS s12, e.s13 AS s13, e.s14 AS s14, e.s15 AS s15, e.s17 AS s17, e.s20 AS s20, e.s21 AS s21 FROM elements) ON s2, s3, s4, s7, s8, s9, s11, s12, s13, s14, s15, s17, s20, s21 INTO NAME sensor VALUE x),
both_sides AS (
  SELECT sensor, x, 1 AS t, 0 AS s FROM trained WHERE NOT isnan(x) UNION ALL SELECT sensor, x, 0, 1 FROM scored WHERE NOT isnan(x)
),
running AS (
  SELECT sensor, x, t, s, sum(t) OVER w AS t_upto, sum(s) OVER w AS s_upto, sum(t) OVER e AS t_all, sum(s) OVER e AS s_all
  FROM both_sides WINDOW w AS (PARTITION BY sensor ORDER BY x), e AS (PARTITION BY sensor)
),
found AS (
  SELECT sensor, sum(t) AS n_train, sum(s) AS n_scored, avg(x) FILTER (WHERE t = 1) AS train_mean,
         avg(x) FILTER (WHERE s = 1) AS scored_mean, max(abs(t_upto / nullif(t_all, 0) - s_upto / nullif(s_all, 0))) AS distance
  FROM running GROUP BY sensor
)
SELECT n.sensor, coalesce(n_train, 0) AS n_train, coalesce(n_scored, 0) AS n_scored, train_mean, scored_mean, distance
FROM (SELECT unnest(['s2', 's3', 's4', 's7', 's8', 's9', 's11', 's12', 's13', 's14', 's15', 's17', 's20', 's21']) AS sensor) n LEFT JOIN found USING (sensor)
