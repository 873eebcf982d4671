SELECT * FROM model_runs
