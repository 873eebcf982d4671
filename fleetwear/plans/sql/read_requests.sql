WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests)
SELECT request_id, engine_id, CAST(p AS BIGINT) AS pos, "window"[p].cycle AS cycle, "window"[p].op1 AS op1, "window"[p].op2 AS op2, "window"[p].op3 AS op3, "window"[p].s1 AS s1, "window"[p].s2 AS s2, "window"[p].s3 AS s3, "window"[p].s4 AS s4, "window"[p].s5 AS s5, "window"[p].s6 AS s6, "window"[p].s7 AS s7, "window"[p].s8 AS s8, "window"[p].s9 AS s9, "window"[p].s10 AS s10, "window"[p].s11 AS s11, "window"[p].s12 AS s12, "window"[p].s13 AS s13, "window"[p].s14 AS s14, "window"[p].s15 AS s15, "window"[p].s16 AS s16, "window"[p].s17 AS s17, "window"[p].s18 AS s18, "window"[p].s19 AS s19, "window"[p].s20 AS s20, "window"[p].s21 AS s21
FROM r, range(1, coalesce(len("window"), 0) + 1) AS g(p)
