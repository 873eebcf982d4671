"""Reading and request validation, quarantine, and the de-duplicated table of current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.schema import KEY, MAX_WINDOW_READINGS, MEASUREMENTS, ORDER


def failed_rules(measurements=MEASUREMENTS, key: str = KEY, order: str = ORDER):
    """Names of the broken columns of a reading, in table column order.

    ``key`` and ``order`` must be positive; every measurement must be present and not NaN.
    """
    checks = [F.when(~F.coalesce(F.col(key) > 0, F.lit(False)), F.lit(key)),
              F.when(~F.coalesce(F.col(order) > 0, F.lit(False)), F.lit(order))]
    checks += [F.when(F.col(m).isNull() | F.isnan(F.col(m)), F.lit(m)) for m in measurements]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def with_failures(df: DataFrame, measurements=MEASUREMENTS) -> DataFrame:
    return df.withColumn("failed", failed_rules(measurements))


def validate_readings(df: DataFrame, measurements=MEASUREMENTS, keep=("engine_id", "cycle", "received_at")) -> DataFrame:
    """One row per input row breaking a rule, with the broken column names and their number."""
    flagged = with_failures(df, measurements)
    return (flagged.filter(F.size("failed") > 0)
            .select(*keep, "failed", F.size("failed").cast("bigint").alias("n_failed")))


def failure_counts(df: DataFrame, measurements=MEASUREMENTS, key: str = KEY, order: str = ORDER) -> DataFrame:
    """Rows failing each rule, zero included, from one aggregate over the input."""
    rules = [key, order] + list(measurements)
    flagged = with_failures(df, measurements)
    counts = flagged.agg(*[F.count_if(F.array_contains("failed", r)).alias(r) for r in rules])
    return counts.unpivot([], rules, "rule", "n_failed").select("rule", F.col("n_failed").cast("bigint"))


def split_quarantine(df: DataFrame, measurements=MEASUREMENTS) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, failing rows with their reasons)."""
    flagged = with_failures(df, measurements)
    good = flagged.filter(F.size("failed") == 0).drop("failed")
    bad = flagged.filter(F.size("failed") > 0)
    return good, bad


def require_valid(df: DataFrame, measurements=MEASUREMENTS) -> DataFrame:
    """Stop with an error when any row breaks a rule; otherwise return the input unchanged."""
    bad = with_failures(df, measurements).filter(F.size("failed") > 0).limit(1).count()
    if bad:
        raise ValueError("readings break the schema rules; run validate_readings for the list")
    return df


def latest_per_reading(df: DataFrame, measurements=MEASUREMENTS, key: str = KEY, order: str = ORDER,
                       arrival: str = "received_at") -> DataFrame:
    """One row per (key, order): the latest arrival wins, ties go to the smallest measurements in order.

    A partial aggregate runs before the shuffle, so a reading re-sent many times costs one row per map
    task, never one task holding all copies.
    """
    keep = [arrival] + list(measurements)
    rank = F.struct(F.col(arrival), *[F.negative(F.col(m)).alias(m) for m in measurements])
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), rank).alias("_best")
    return df.groupBy(key, order).agg(best).select(key, order, *[F.col(f"_best.{c}").alias(c) for c in keep])


def current_readings(raw: DataFrame, measurements=MEASUREMENTS, keep_arrival: bool = False) -> DataFrame:
    """Valid readings with one row per (engine_id, cycle), as every training job sees them."""
    good, _ = split_quarantine(raw, measurements)
    current = latest_per_reading(good, measurements)
    return current if keep_arrival else current.drop("received_at")


def request_reasons(window="window", engine=KEY, max_readings: int = MAX_WINDOW_READINGS,
                    measurements=MEASUREMENTS):
    """Reasons a scoring request is rejected, in a fixed order; empty when it is valid."""
    w = F.col(window)
    n = F.coalesce(F.size(w), F.lit(0))

    def missing(e):
        return F.exists(F.array(*[e[c].isNull() for c in [ORDER] + list(measurements)]), lambda b: b)

    checks = [
        F.when(~F.coalesce(F.col(engine) > 0, F.lit(False)), F.lit("engine_id")),
        F.when(n == 0, F.lit("window_empty")),
        F.when(n > max_readings, F.lit("window_too_long")),
        F.when(F.coalesce(F.exists(w, lambda e: e.isNull() | missing(e)), F.lit(False)), F.lit("missing_field")),
        F.when(F.coalesce(F.exists(w, lambda e: e[ORDER] <= 0), F.lit(False)), F.lit("cycle")),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Repeated deliveries of a request are identical rows; keep one per request id."""
    return requests.dropDuplicates([key])


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: window length, validity and the reasons for rejection."""
    reqs = distinct_requests(requests)
    return reqs.select(
        "request_id", KEY,
        F.coalesce(F.size("window"), F.lit(0)).cast("bigint").alias("n_readings"),
        request_reasons().alias("reasons"),
    ).select("request_id", KEY, "n_readings", (F.size("reasons") == 0).alias("valid"), "reasons")


def request_status(requests: DataFrame, min_scorable: int = 11) -> DataFrame:
    """invalid, unscorable (valid but too short to leave a feature row) or scorable, per request id."""
    checked = validate_requests(requests)
    status = (F.when(~F.col("valid"), F.lit("invalid"))
              .when(F.col("n_readings") < min_scorable, F.lit("unscorable"))
              .otherwise(F.lit("scorable")))
    return checked.select("request_id", KEY, "n_readings", status.alias("status"))
