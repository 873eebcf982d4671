WITH r AS (
  SELECT ts, upper(trim(method)) AS method, split_part(endpoint, '?', 1) AS endpoint, status, latency FROM request_log),
ok AS (SELECT * FROM r WHERE status = '200' AND latency IS NOT NULL AND latency >= 0),
le AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE]) AS le)
SELECT method, endpoint, le, count(*) FILTER (WHERE latency <= le) AS bucket_count,
       any_value(s) AS latency_sum, any_value(c) AS latency_count
FROM (SELECT *, sum(latency) OVER (PARTITION BY method, endpoint) AS s, count(*) OVER (PARTITION BY method, endpoint) AS c FROM ok)
CROSS JOIN le GROUP BY method, endpoint, le
