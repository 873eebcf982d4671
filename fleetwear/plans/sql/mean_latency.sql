WITH r AS (
  SELECT ts, upper(trim(method)) AS method, split_part(endpoint, '?', 1) AS endpoint, status, latency FROM request_log)
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, method, endpoint, sum(latency) / count(latency) AS mean_latency, count(*) AS n
FROM r WHERE status = '200' AND latency IS NOT NULL AND latency >= 0 GROUP BY ALL
