WITH f AS (
  SELECT task, run_id, model, value, row_number() OVER (ORDER BY value ASC, model ASC, run_id ASC) AS rank
  FROM model_runs WHERE task = 'forecast' AND metric = 'rmse'),
c AS (
  SELECT task, run_id, model, value, row_number() OVER (ORDER BY value DESC, model ASC, run_id ASC) AS rank
  FROM model_runs WHERE task = 'failure' AND metric = 'auc_roc')
SELECT task, rank, run_id, model, value FROM f WHERE rank <= 10
UNION ALL SELECT task, rank, run_id, model, value FROM c WHERE rank <= 10
