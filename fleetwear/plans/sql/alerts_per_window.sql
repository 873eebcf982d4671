SELECT time_bucket(INTERVAL 5 MINUTE, CAST(timestamp AS TIMESTAMPTZ)) AS window_start, alert_level, count(*) AS n
FROM alert_log GROUP BY ALL
