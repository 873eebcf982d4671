-- Holdout units paired with truth line n = n-th smallest engine of the file.
WITH tok AS (
  SELECT file, line_no, regexp_extract_all(text, '[^ \t]+') AS t FROM holdout_lines),
parsed AS (
  SELECT file, line_no, len(t) AS n_tok, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS engine_id, CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS cycle, CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[3] AS DOUBLE)) THEN TRY_CAST(t[3] AS DOUBLE) END AS op1, CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[4] AS DOUBLE)) THEN TRY_CAST(t[4] AS DOUBLE) END AS op2, CASE WHEN regexp_full_match(t[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[5] AS DOUBLE)) THEN TRY_CAST(t[5] AS DOUBLE) END AS op3, CASE WHEN regexp_full_match(t[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[6] AS DOUBLE)) THEN TRY_CAST(t[6] AS DOUBLE) END AS s1, CASE WHEN regexp_full_match(t[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[7] AS DOUBLE)) THEN TRY_CAST(t[7] AS DOUBLE) END AS s2, CASE WHEN regexp_full_match(t[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[8] AS DOUBLE)) THEN TRY_CAST(t[8] AS DOUBLE) END AS s3, CASE WHEN regexp_full_match(t[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[9] AS DOUBLE)) THEN TRY_CAST(t[9] AS DOUBLE) END AS s4, CASE WHEN regexp_full_match(t[10], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[10] AS DOUBLE)) THEN TRY_CAST(t[10] AS DOUBLE) END AS s5, CASE WHEN regexp_full_match(t[11], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[11] AS DOUBLE)) THEN TRY_CAST(t[11] AS DOUBLE) END AS s6, CASE WHEN regexp_full_match(t[12], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[12] AS DOUBLE)) THEN TRY_CAST(t[12] AS DOUBLE) END AS s7, CASE WHEN regexp_full_match(t[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[13] AS DOUBLE)) THEN TRY_CAST(t[13] AS DOUBLE) END AS s8, CASE WHEN regexp_full_match(t[14], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[14] AS DOUBLE)) THEN TRY_CAST(t[14] AS DOUBLE) END AS s9, CASE WHEN regexp_full_match(t[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[15] AS DOUBLE)) THEN TRY_CAST(t[15] AS DOUBLE) END AS s10, CASE WHEN regexp_full_match(t[16], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[16] AS DOUBLE)) THEN TRY_CAST(t[16] AS DOUBLE) END AS s11, CASE WHEN regexp_full_match(t[17], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[17] AS DOUBLE)) THEN TRY_CAST(t[17] AS DOUBLE) END AS s12, CASE WHEN regexp_full_match(t[18], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[18] AS DOUBLE)) THEN TRY_CAST(t[18] AS DOUBLE) END AS s13, CASE WHEN regexp_full_match(t[19], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[19] AS DOUBLE)) THEN TRY_CAST(t[19] AS DOUBLE) END AS s14, CASE WHEN regexp_full_match(t[20], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[20] AS DOUBLE)) THEN TRY_CAST(t[20] AS DOUBLE) END AS s15, CASE WHEN regexp_full_match(t[21], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[21] AS DOUBLE)) THEN TRY_CAST(t[21] AS DOUBLE) END AS s16, CASE WHEN regexp_full_match(t[22], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[22] AS DOUBLE)) THEN TRY_CAST(t[22] AS DOUBLE) END AS s17, CASE WHEN regexp_full_match(t[23], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[23] AS DOUBLE)) THEN TRY_CAST(t[23] AS DOUBLE) END AS s18, CASE WHEN regexp_full_match(t[24], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[24] AS DOUBLE)) THEN TRY_CAST(t[24] AS DOUBLE) END AS s19, CASE WHEN regexp_full_match(t[25], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[25] AS DOUBLE)) THEN TRY_CAST(t[25] AS DOUBLE) END AS s20, CASE WHEN regexp_full_match(t[26], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t[26] AS DOUBLE)) THEN TRY_CAST(t[26] AS DOUBLE) END AS s21
  FROM tok WHERE len(t) > 0),
good AS (SELECT * FROM parsed WHERE n_tok = 26 AND engine_id > 0 AND cycle > 0 AND op1 IS NOT NULL AND op2 IS NOT NULL AND op3 IS NOT NULL AND s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND s4 IS NOT NULL AND s5 IS NOT NULL AND s6 IS NOT NULL AND s7 IS NOT NULL AND s8 IS NOT NULL AND s9 IS NOT NULL AND s10 IS NOT NULL AND s11 IS NOT NULL AND s12 IS NOT NULL AND s13 IS NOT NULL AND s14 IS NOT NULL AND s15 IS NOT NULL AND s16 IS NOT NULL AND s17 IS NOT NULL AND s18 IS NOT NULL AND s19 IS NOT NULL AND s20 IS NOT NULL AND s21 IS NOT NULL),
truth AS (
  SELECT file, line_no, replace(file, 'rul_', 'test_') AS unit_file,
         CASE WHEN regexp_full_match(trim(text, ' 	'), '[+-]?[0-9]+') THEN TRY_CAST(trim(text, ' 	') AS BIGINT) END AS true_rul
  FROM rul_lines WHERE length(trim(text, ' 	')) > 0),
units AS (
  SELECT file, engine_id, max(cycle) AS last_cycle, count(*) AS n_lines,
         row_number() OVER (PARTITION BY file ORDER BY engine_id) AS unit_no
  FROM good GROUP BY file, engine_id)
SELECT u.file, u.engine_id, u.last_cycle, u.n_lines, t.true_rul
FROM units u LEFT JOIN truth t ON t.unit_file = u.file AND t.line_no = u.unit_no
