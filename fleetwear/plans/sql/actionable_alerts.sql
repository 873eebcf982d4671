WITH th AS (
  SELECT calibration_id, coalesce(TRY_CAST(json_extract(body, '$.warning') AS DOUBLE), 2.0) AS warning,
         coalesce(TRY_CAST(json_extract(body, '$.critical') AS DOUBLE), 3.0) AS critical,
         TRY_CAST(json_extract(body, '$.mean') AS DOUBLE) AS mean, TRY_CAST(json_extract(body, '$.std') AS DOUBLE) AS std
  FROM calibrations
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  ORDER BY saved_at DESC, calibration_id DESC LIMIT 1),
thr AS (
  SELECT * FROM th UNION ALL
  SELECT NULL, 2.0, 3.0, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM th)),
s AS (SELECT DISTINCT ON (request_id) * FROM score_log),
g AS (
  SELECT s.*, t.warning, t.critical, t.std,
    CASE WHEN NOT (lower(CAST(anomaly_score AS VARCHAR)) LIKE '%nan%') AND anomaly_score >= t.critical THEN 'high'
         WHEN NOT (lower(CAST(anomaly_score AS VARCHAR)) LIKE '%nan%') AND anomaly_score >= t.warning THEN 'medium' ELSE 'low' END AS anomaly_level
  FROM s CROSS JOIN thr t),
a AS (
  SELECT *,
    CASE WHEN failure_probability > 0.7 AND (greatest(forecast, 0) < 8 OR anomaly_level = 'high') THEN 'CRITICAL'
         WHEN (greatest(forecast, 0) < 15 AND failure_probability > 0.5) OR anomaly_level IN ('medium', 'high') THEN 'WARNING'
         ELSE 'NORMAL' END AS alert_level
  FROM g),
b AS (
  SELECT *,
    CASE alert_level WHEN 'CRITICAL' THEN 'Schedule emergency maintenance within 24 hours.'
                     WHEN 'WARNING' THEN 'Plan maintenance within next 7 days. Monitor closely.'
                     ELSE 'Continue standard monitoring schedule.' END AS recommended_action
  FROM a)
SELECT request_id, engine_id, scored_at, alert_level FROM b WHERE alert_level <> 'NORMAL'
