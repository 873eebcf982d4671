-- Rule failures of the labelled raw table (every row kept).
WITH l AS (
  SELECT engine_id, cycle, least(max(cycle) OVER (PARTITION BY engine_id) - cycle, 125) AS rul FROM engine_readings)
SELECT 'engine_id_positive' AS rule, count(*) FILTER (WHERE NOT coalesce(engine_id > 0, false)) AS n_failed FROM l
UNION ALL SELECT 'cycle_positive', count(*) FILTER (WHERE NOT coalesce(cycle > 0, false)) FROM l
UNION ALL SELECT 'rul_non_negative', count(*) FILTER (WHERE NOT coalesce(rul >= 0, false)) FROM l
