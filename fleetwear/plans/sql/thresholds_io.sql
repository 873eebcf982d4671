WITH th AS (
  SELECT calibration_id, coalesce(TRY_CAST(json_extract(body, '$.warning') AS DOUBLE), 2.0) AS warning,
         coalesce(TRY_CAST(json_extract(body, '$.critical') AS DOUBLE), 3.0) AS critical,
         TRY_CAST(json_extract(body, '$.mean') AS DOUBLE) AS mean, TRY_CAST(json_extract(body, '$.std') AS DOUBLE) AS std
  FROM calibrations
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  ORDER BY saved_at DESC, calibration_id DESC LIMIT 1),
thr AS (
  SELECT * FROM th UNION ALL
  SELECT NULL, 2.0, 3.0, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM th))
SELECT * FROM thr
