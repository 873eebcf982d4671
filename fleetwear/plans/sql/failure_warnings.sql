-- Alerts during each engine's last 30 cycles, and the lead of the first one.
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
ends AS (SELECT engine_id, max(cycle) AS m FROM valid GROUP BY engine_id),
stretch AS (
  SELECT engine_id, min(recorded_at) AS from_at, max(recorded_at) FILTER (WHERE cycle = m) AS failed_at
  FROM valid JOIN ends USING (engine_id) WHERE cycle >= m - 30 GROUP BY engine_id
),
heard AS (
  SELECT s.engine_id, s.failed_at, a.alert_level, a."timestamp"::TIMESTAMPTZ AT TIME ZONE 'UTC' AS heard_at
  FROM stretch s LEFT JOIN alert_log a ON a.engine_id = s.engine_id
    AND a."timestamp"::TIMESTAMPTZ AT TIME ZONE 'UTC' BETWEEN s.from_at::TIMESTAMP AND s.failed_at::TIMESTAMP
)
SELECT engine_id, failed_at, count(*) FILTER (WHERE alert_level = 'CRITICAL') AS n_critical,
       count(*) FILTER (WHERE alert_level = 'WARNING') AS n_warning, min(heard_at) AS first_alert_at,
       epoch(failed_at::TIMESTAMP - min(heard_at)) / 3600.0 AS lead_hours
FROM heard GROUP BY engine_id, failed_at
