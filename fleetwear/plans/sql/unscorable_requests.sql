WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
c AS (
  SELECT request_id, engine_id, coalesce(len("window"), 0) AS n_readings,
    list_filter([
      CASE WHEN NOT coalesce(engine_id > 0, false) THEN 'engine_id' END,
      CASE WHEN coalesce(len("window"), 0) = 0 THEN 'window_empty' END,
      CASE WHEN coalesce(len("window"), 0) > 50 THEN 'window_too_long' END,
      CASE WHEN coalesce(len(list_filter("window", lambda e: e IS NULL OR e.cycle IS NULL OR e.op1 IS NULL OR e.op2 IS NULL OR e.op3 IS NULL OR e.s1 IS NULL OR e.s2 IS NULL OR e.s3 IS NULL OR e.s4 IS NULL OR e.s5 IS NULL OR e.s6 IS NULL OR e.s7 IS NULL OR e.s8 IS NULL OR e.s9 IS NULL OR e.s10 IS NULL OR e.s11 IS NULL OR e.s12 IS NULL OR e.s13 IS NULL OR e.s14 IS NULL OR e.s15 IS NULL OR e.s16 IS NULL OR e.s17 IS NULL OR e.s18 IS NULL OR e.s19 IS NULL OR e.s20 IS NULL OR e.s21 IS NULL)), 0) > 0 THEN 'missing_field' END,
      CASE WHEN coalesce(len(list_filter("window", lambda e: e.cycle <= 0)), 0) > 0 THEN 'cycle' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM r)
SELECT request_id, engine_id, n_readings,
       CASE WHEN len(reasons) > 0 THEN 'invalid' WHEN n_readings <= 10 THEN 'unscorable' ELSE 'scorable' END AS status FROM c
