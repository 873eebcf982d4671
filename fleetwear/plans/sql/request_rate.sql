WITH r AS (
  SELECT ts, upper(trim(method)) AS method, split_part(endpoint, '?', 1) AS endpoint, status, latency FROM request_log)
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, method, endpoint, status, count(*) / 60.0 AS rate FROM r GROUP BY ALL
