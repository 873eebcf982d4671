"""Jobs over the run-to-failure reading history: ingest, labels, features, splits and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import features as fe
from fleetwear.operators import labels, quality, split
from fleetwear.schema import FAILURE_HORIZON, KEY, MEASUREMENTS, MODELLED_SENSORS, ORDER, RUL_CAP, SEED, VALIDATION_FRACTION
from fleetwear.session import work_path
from fleetwear.sources import tables


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated readings of the folder's engine_readings table."""
    return quality.current_readings(tables.load(spark, data_dir, "engine_readings"))


def training_features(spark: SparkSession, data_dir: str, cap: int = RUL_CAP) -> DataFrame:
    """Feature rows of the folder: current readings, labels and all manifest features, warm-up dropped."""
    return fe.build_features(current(spark, data_dir), cap=cap)


def ingest_training_history(spark: SparkSession, data_dir: str, cap: int = RUL_CAP, fail_on_invalid: bool = False) -> DataFrame:
    """Validate raw readings, quarantine failures, label current readings and write the labelled table.

    Both tables are replaced on each run, so a rerun after a stop writes the same result.
    """
    root = work_path(spark, data_dir, "tables")
    raw = tables.load(spark, data_dir, "engine_readings")
    if fail_on_invalid:
        quality.require_valid(raw)
    good, bad = quality.split_quarantine(raw)
    tables.write_table(bad, root, "quarantined_readings")
    labelled = labels.rul_label(quality.latest_per_reading(good).drop("received_at"), cap=cap)
    tables.write_table(labelled.select(KEY, ORDER, *MEASUREMENTS, F.col("rul").cast("bigint")), root, "labelled_readings")
    return tables.read_table(spark, root, "labelled_readings")


def validate_readings(spark: SparkSession, data_dir: str, stop: bool = False) -> DataFrame:
    """Failing readings with the rules they break, from the table ``quarantined_readings`` that this writes; their counts per
    rule go to ``reading_failures``. With ``stop``, any failing reading is an error instead, once the counts are written."""
    raw, root = tables.load(spark, data_dir, "engine_readings"), work_path(spark, data_dir, "tables")
    tables.write_table(quality.failure_counts(raw), root, "reading_failures")
    failures = tables.read_table(spark, root, "reading_failures").filter("n_failed > 0")
    if stop and not failures.isEmpty():
        raise ValueError(f"readings break rules: {', '.join(sorted(r['rule'] for r in failures.collect()))}")
    tables.write_table(quality.validate_readings(raw), root, "quarantined_readings")
    return tables.read_table(spark, root, "quarantined_readings")


def validate_features(spark: SparkSession, data_dir: str, cap: int = RUL_CAP) -> DataFrame:
    """Rule failure counts of the labelled raw table (every row, repeats kept)."""
    raw = tables.load(spark, data_dir, "engine_readings")
    labelled = labels.rul_label(raw, cap=cap)
    counts = labelled.agg(
        F.count_if(~F.coalesce(F.col(KEY) > 0, F.lit(False))).alias("engine_id_positive"),
        F.count_if(~F.coalesce(F.col(ORDER) > 0, F.lit(False))).alias("cycle_positive"),
        F.count_if(~F.coalesce(F.col("rul") >= 0, F.lit(False))).alias("rul_non_negative"),
    )
    return counts.unpivot([], ["engine_id_positive", "cycle_positive", "rul_non_negative"], "rule", "n_failed") \
        .select("rule", F.col("n_failed").cast("bigint"))


def rul_label(spark: SparkSession, data_dir: str, cap: int = RUL_CAP) -> DataFrame:
    return labels.rul_label(current(spark, data_dir), cap=cap).select(KEY, ORDER, F.col("rul").cast("bigint"))


def failure_label(spark: SparkSession, data_dir: str, horizon: int = FAILURE_HORIZON, cap: int = RUL_CAP) -> DataFrame:
    labelled = labels.rul_label(current(spark, data_dir), cap=cap)
    return labels.failure_label(labelled, horizon).select(KEY, ORDER, F.col("rul").cast("bigint"), "failure")


def cycle_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.cycle_norm(current(spark, data_dir)).select(KEY, ORDER, "cycle_norm")


def _window_job(spark: SparkSession, data_dir: str, kind: str, names: list[str]) -> DataFrame:
    framed = fe.unit_windows(current(spark, data_dir), kinds=(kind,), keep=[KEY, ORDER])
    return framed.select(KEY, ORDER, *names)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_job(spark, data_dir, "lag", fe.lag_names())


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_job(spark, data_dir, "rolling", [f"{s}_rmean_{n}" for s in MODELLED_SENSORS for n in (5, 10)])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_job(spark, data_dir, "rolling", [f"{s}_rstd_{n}" for s in MODELLED_SENSORS for n in (5, 10)])


def delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_job(spark, data_dir, "delta", [f"{s}_delta" for s in MODELLED_SENSORS])


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_job(spark, data_dir, "trend", [f"{s}_trend" for s in MODELLED_SENSORS])


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    framed = fe.unit_windows(current(spark, data_dir), kinds=("lag",), sensors=MODELLED_SENSORS, keep=[KEY, ORDER])
    return fe.drop_warmup(framed, fe.lag_names()).select(KEY, ORDER, F.col("pos").cast("bigint"))


def latest_readings(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return fe.latest_readings(current(spark, data_dir), n=n).withColumn("recency", F.col("recency").cast("bigint"))


def near_failure_trends(spark: SparkSession, data_dir: str, horizon: int = FAILURE_HORIZON, cap: int = RUL_CAP) -> DataFrame:
    """Readings within ``horizon`` cycles of failure with each modelled sensor's trailing trend."""
    framed = fe.unit_windows(current(spark, data_dir), kinds=("trend",), keep=[KEY, ORDER])
    rows = framed.filter(F.col("pos") > fe.WARMUP_ROWS).withColumn("rul", fe.rul_expr("last_order", ORDER, cap))
    return rows.filter(F.col("rul") <= horizon).select(KEY, ORDER, F.col("rul").cast("bigint"),
                                                       *[f"{s}_trend" for s in MODELLED_SENSORS])


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct engines of the raw table, current readings and feature rows."""
    raw = tables.load(spark, data_dir, "engine_readings")
    cur = quality.current_readings(raw)
    feats = split_rows(cur)

    def stage(df, name):
        return df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct(KEY).alias("n_engines"))

    return stage(raw, "raw").unionByName(stage(cur, "current")).unionByName(stage(feats, "features"))


def split_rows(cur: DataFrame) -> DataFrame:
    """Feature rows' keys: current readings without each engine's first 10 rows."""
    located = fe.sequence.positions(cur.select(KEY, ORDER), [KEY], [ORDER])
    return located.filter(F.col("pos") > fe.WARMUP_ROWS).select(KEY, ORDER)


def pick_validation_units(spark: SparkSession, data_dir: str, fraction: float = VALIDATION_FRACTION,
                          seed: int = SEED) -> DataFrame:
    return split.pick_validation_units(split_rows(current(spark, data_dir)), fraction, seed)


def split_by_unit(spark: SparkSession, data_dir: str, validation_units: DataFrame | None = None) -> DataFrame:
    """Feature rows with their split; writes the training and validation key tables."""
    rows = split_rows(current(spark, data_dir))
    val = validation_units if validation_units is not None else split.pick_validation_units(rows)
    out = split.split_by_unit(rows, val).select(KEY, ORDER, "split")
    root = work_path(spark, data_dir, "tables")
    tables.write_table(out, root, "unit_split", partition_by=["split"])
    return tables.read_table(spark, root, "unit_split").select(KEY, ORDER, "split")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(current(spark, data_dir)).cache()
    tr, va = split.train_validation(rows, split.pick_validation_units(rows))
    return split.split_audit(rows, tr, va)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.assemble_features(training_features(spark, data_dir))


def write_table(spark: SparkSession, data_dir: str, name: str = "engine_readings_copy") -> DataFrame:
    """Write the folder's engine_readings as a named table and read it back."""
    root = work_path(spark, data_dir, "tables")
    tables.write_table(tables.load(spark, data_dir, "engine_readings"), root, name)
    return tables.read_table(spark, root, name)


def read_table(spark: SparkSession, data_dir: str, name: str = "model_runs_copy") -> DataFrame:
    """Read a named table written from the folder's model_runs."""
    root = work_path(spark, data_dir, "tables")
    tables.write_table(tables.load(spark, data_dir, "model_runs"), root, name)
    return tables.read_table(spark, root, name)
