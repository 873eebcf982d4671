SELECT row_number() OVER (ORDER BY CAST(timestamp AS TIMESTAMPTZ) DESC, alert_id DESC) AS rank, *
FROM alert_log ORDER BY CAST(timestamp AS TIMESTAMPTZ) DESC, alert_id DESC LIMIT 100
