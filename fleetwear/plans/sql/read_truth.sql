WITH truth AS (
  SELECT file, line_no, replace(file, 'rul_', 'test_') AS unit_file,
         CASE WHEN regexp_full_match(trim(text, ' 	'), '[+-]?[0-9]+') THEN TRY_CAST(trim(text, ' 	') AS BIGINT) END AS true_rul
  FROM rul_lines WHERE length(trim(text, ' 	')) > 0)
SELECT * FROM truth
