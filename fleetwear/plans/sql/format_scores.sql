WITH s AS (SELECT DISTINCT ON (request_id) * FROM score_log)
SELECT request_id, engine_id, round(greatest(forecast, 0), 2) AS forecast,
       CASE WHEN (lower(CAST(anomaly_score AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE round(anomaly_score, 4) END AS anomaly_score,
       CASE WHEN (lower(CAST(failure_probability AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE round(failure_probability, 4) END AS failure_probability FROM s
