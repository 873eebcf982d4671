WITH s AS (SELECT DISTINCT ON (request_id) * FROM score_log),
v AS (SELECT stage, greatest(forecast, 0) AS f, failure_probability AS p,
             CASE WHEN (lower(CAST(anomaly_score AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE anomaly_score END AS a FROM s WHERE stage IS NOT NULL)
SELECT stage, count(*) AS n,
  avg(f) AS forecast_mean, min(f) AS forecast_min, max(f) AS forecast_max, stddev_samp(f) AS forecast_std,
  avg(p) AS failure_probability_mean, min(p) AS failure_probability_min, max(p) AS failure_probability_max,
  stddev_samp(p) AS failure_probability_std,
  avg(a) AS anomaly_score_mean, min(a) AS anomaly_score_min, max(a) AS anomaly_score_max, stddev_samp(a) AS anomaly_score_std
FROM v GROUP BY stage
