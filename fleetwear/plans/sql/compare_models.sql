WITH p AS (SELECT task, min(run_id) AS b, max(run_id) AS c FROM model_runs GROUP BY task),
rules AS (SELECT * FROM (VALUES ('forecast', 'rmse', true), ('forecast', 'mae', true), ('forecast', 'r2', false),
  ('forecast', 'training_time_seconds', true), ('failure', 'auc_roc', false), ('failure', 'training_time_seconds', true)) v(task, metric, lower)),
j AS (
  SELECT r.task, r.metric, b.value AS baseline_value, c.value AS challenger_value, r.lower
  FROM rules r JOIN p ON p.task = r.task
  JOIN model_runs b ON b.task = r.task AND b.metric = r.metric AND b.run_id = p.b
  JOIN model_runs c ON c.task = r.task AND c.metric = r.metric AND c.run_id = p.c)
SELECT task, metric, baseline_value, challenger_value,
  CASE WHEN metric = 'training_time_seconds' THEN CASE WHEN baseline_value < challenger_value THEN 'baseline' ELSE 'challenger' END
       WHEN lower THEN CASE WHEN challenger_value < baseline_value THEN 'challenger' ELSE 'baseline' END
       ELSE CASE WHEN challenger_value > baseline_value THEN 'challenger' ELSE 'baseline' END END AS winner
FROM j
