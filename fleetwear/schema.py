"""Column names, defaults and explicit schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "engine_id"
ORDER = "cycle"

# The three operating settings followed by the 21 sensor channels, in table order.
SETTINGS = ["op1", "op2", "op3"]
SENSORS = [f"s{i}" for i in range(1, 22)]
MEASUREMENTS = SETTINGS + SENSORS

# Sensors that drift with wear and feed the models, in manifest order.
MODELLED_SENSORS = ["s2", "s3", "s4", "s7", "s8", "s9", "s11", "s12", "s13", "s14", "s15", "s17", "s20", "s21"]

LAGS = (1, 3, 5, 10)          # rows back for lag features
ROLLING_WINDOWS = (5, 10)     # trailing frames for rolling mean and std
SLOPE_WINDOW = 10             # trailing frame of the least-squares trend
WARMUP_ROWS = max(LAGS)       # rows per unit without a full set of features
RUL_CAP = 125
FAILURE_HORIZON = 30
VALIDATION_FRACTION = 0.2
SEED = 42
RESIDUAL_WINDOW = 10
MAX_WINDOW_READINGS = 50
DEFAULT_WARNING = 2.0
DEFAULT_CRITICAL = 3.0

# Alert actions, one per level, as the service words them.
ACTIONS = {
    "CRITICAL": "Schedule emergency maintenance within 24 hours.",
    "WARNING": "Plan maintenance within next 7 days. Monitor closely.",
    "NORMAL": "Continue standard monitoring schedule.",
}
STAGES = ["healthy", "mid", "critical"]

# Upper bounds of the service latency histogram, seconds (the client library's defaults).
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]


def feature_manifest(sensors=MODELLED_SENSORS, lags=LAGS, windows=ROLLING_WINDOWS) -> list[str]:
    """Model input names in manifest order: cycle_norm, raw sensors, lags, rolling stats, deltas, trends."""
    names = ["cycle_norm"] + list(sensors)
    names += [f"{s}_lag_{k}" for s in sensors for k in lags]
    names += [f"{s}_{stat}_{n}" for s in sensors for n in windows for stat in ("rmean", "rstd")]
    names += [f"{s}_delta" for s in sensors]
    names += [f"{s}_trend" for s in sensors]
    return names


def _fields(names, dtype):
    return [T.StructField(n, dtype, True) for n in names]


READING_FIELDS = _fields(MEASUREMENTS, T.DoubleType())

ENGINE_READINGS = T.StructType(
    _fields([KEY, ORDER], T.LongType())
    + _fields(["recorded_at", "received_at"], T.TimestampType())
    + READING_FIELDS
)
TEXT_LINES = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("text", T.StringType())]
)
WINDOW_ELEMENT = T.StructType(_fields([ORDER], T.LongType()) + READING_FIELDS)
SCORE_REQUESTS = T.StructType(
    _fields(["request_id", KEY], T.LongType())
    + [T.StructField("submitted_at", T.TimestampType()), T.StructField("window", T.ArrayType(WINDOW_ELEMENT))]
)
WINDOW_SPECS = T.StructType(
    _fields(["request_id", KEY], T.LongType())
    + [T.StructField("stage", T.StringType())]
    + _fields(["window_size", "noise_seed"], T.LongType())
)
STAGE_PROFILES = T.StructType(
    _fields(["stage", "channel"], T.StringType())
    + _fields(["mean", "noise", "drift"], T.DoubleType())
    + [T.StructField("cycle_offset", T.LongType())]
)
REQUEST_LOG = T.StructType(
    [T.StructField("ts", T.TimestampType())]
    + _fields(["method", "endpoint", "status"], T.StringType())
    + [T.StructField("latency", T.DoubleType()), T.StructField("request_id", T.LongType())]
)
SCORE_LOG = T.StructType(
    _fields(["request_id", KEY], T.LongType())
    + [T.StructField("scored_at", T.TimestampType())]
    + _fields(["forecast", "anomaly_score", "failure_probability"], T.DoubleType())
    + [T.StructField("stage", T.StringType())]
)
ALERT_LOG = T.StructType(
    _fields(["alert_id", KEY], T.LongType())
    + [T.StructField("timestamp", T.StringType())]
    + _fields(["anomaly_score", "failure_probability"], T.DoubleType())
    + _fields(["alert_level", "recommended_action"], T.StringType())
)
CALIBRATIONS = T.StructType(
    [T.StructField("calibration_id", T.LongType()), T.StructField("saved_at", T.TimestampType()),
     T.StructField("body", T.StringType())]
)
MODEL_RUNS = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("started_at", T.TimestampType())]
    + _fields(["task", "model", "metric"], T.StringType())
    + [T.StructField("value", T.DoubleType())]
)

TABLE_SCHEMAS = {
    "engine_readings": ENGINE_READINGS,
    "holdout_lines": TEXT_LINES,
    "rul_lines": TEXT_LINES,
    "score_requests": SCORE_REQUESTS,
    "window_specs": WINDOW_SPECS,
    "stage_profiles": STAGE_PROFILES,
    "request_log": REQUEST_LOG,
    "score_log": SCORE_LOG,
    "alert_log": ALERT_LOG,
    "calibrations": CALIBRATIONS,
    "model_runs": MODEL_RUNS,
}
