-- Scores of real engines against the life they had left, by month.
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
live AS (SELECT DISTINCT request_id, engine_id, scored_at, forecast, failure_probability FROM score_log WHERE stage IS NULL),
reached AS (
  SELECT request_id, scored_at, forecast, failure_probability, max(v.cycle) AS c, any_value(m) AS m
  FROM live JOIN valid v ON v.engine_id = live.engine_id AND v.recorded_at <= live.scored_at
  JOIN ends ON ends.engine_id = live.engine_id
  GROUP BY request_id, scored_at, forecast, failure_probability
),
pairs AS (
  SELECT date_trunc('month', scored_at)::DATE AS month, greatest(forecast, 0) AS p, least(m - c, 125) AS a,
         failure_probability >= 0.5 AS called
  FROM reached WHERE c < m
)
SELECT month, count(*) AS n, sqrt(avg((p - a) ** 2)) AS rmse, avg(abs(p - a)) AS mae,
       coalesce(count(*) FILTER (WHERE called AND a <= 30) / nullif(count(*) FILTER (WHERE called), 0), 0) AS precision,
       coalesce(count(*) FILTER (WHERE called AND a <= 30) / nullif(count(*) FILTER (WHERE a <= 30), 0), 0) AS recall
FROM pairs GROUP BY month
