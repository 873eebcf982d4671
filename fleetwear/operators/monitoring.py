"""Looking back at the service: warnings before failures, accuracy of past scores, drift of the sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.functions.columns import iso_instant, utc_day
from fleetwear.schema import FAILURE_HORIZON, KEY, MODELLED_SENSORS, ORDER, RUL_CAP


def failures(readings: DataFrame) -> DataFrame:
    """When each engine failed: its largest cycle and the latest time recorded for it, as histories run to failure."""
    end = F.max(F.struct(ORDER, "recorded_at")).alias("end")
    return readings.groupBy(KEY).agg(end).select(
        KEY, F.col(f"end.{ORDER}").alias("last_cycle"), F.col("end.recorded_at").alias("failed_at"))


def failure_warnings(readings: DataFrame, alert_log: DataFrame, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Alerts of each engine during its last ``horizon`` cycles, and how long before the failure the first one came.

    One row per engine with readings (valid ones, any arrival), also without alerts.
    """
    cycles = readings.groupBy(KEY, ORDER).agg(F.min("recorded_at").alias("first_at"))
    stretch = cycles.join(failures(readings), KEY).filter(F.col(ORDER) >= F.col("last_cycle") - horizon).groupBy(KEY).agg(
        F.min("first_at").alias("from_at"), F.first("failed_at").alias("failed_at"))
    alerts = alert_log.select(KEY, "alert_level", iso_instant("timestamp").alias("at"))
    # Alerts are summed up per engine and instant before they meet the stretches, so a noisy engine stays small.
    summed = alerts.groupBy(KEY, "at").agg(*[F.count_if(F.col("alert_level") == level).alias(name)
                                             for name, level in (("critical", "CRITICAL"), ("warning", "WARNING"))])
    heard = summed.join(stretch, KEY).filter(F.col("at").between(F.col("from_at"), F.col("failed_at"))).groupBy(KEY).agg(
        F.sum("critical").alias("critical"), F.sum("warning").alias("warning"), F.min("at").alias("first_alert_at"))
    hours = (F.unix_micros("failed_at") - F.unix_micros("first_alert_at")) / 3.6e9
    return stretch.join(heard, KEY, "left").select(
        KEY, "failed_at", F.coalesce("critical", F.lit(0)).cast("bigint").alias("n_critical"),
        F.coalesce("warning", F.lit(0)).cast("bigint").alias("n_warning"), "first_alert_at", hours.alias("lead_hours"))


def remaining_at(scores: DataFrame, readings: DataFrame, at: str = "scored_at") -> DataFrame:
    """``scores`` with the cycle their engine had reached by then, and its last one; rows before any reading are left out.

    The largest cycle so far is a running maximum per engine and day on top of that of the days before, so an engine
    with a long history is spread over many tasks.
    """
    events = scores.select(KEY, F.col(at).alias("at"), F.struct(*scores.columns).alias("score"), F.lit(None).cast("bigint").alias("seen"))
    events = events.unionByName(readings.select(KEY, F.col("recorded_at").alias("at"), F.col(ORDER).alias("seen")),
                                allowMissingColumns=True).withColumn("day", utc_day("at"))
    before = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(KEY, "day").agg(F.max("seen").alias("most")).select(
        KEY, "day", F.max("most").over(before).alias("earlier"), F.max("most").over(Window.partitionBy(KEY)).alias("last_cycle"))
    today = F.max("seen").over(Window.partitionBy(KEY, "day").orderBy("at"))  # readings of the same instant count
    reached = events.withColumn("today", today).filter("score IS NOT NULL").join(days, [KEY, "day"])
    return reached.select("score.*", F.greatest("today", "earlier").alias("reached"), "last_cycle").filter("reached IS NOT NULL")


def score_accuracy(scores: DataFrame, readings: DataFrame, cap: int = RUL_CAP, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Error of the service's forecasts and failure calls per UTC month, against how long its engines really ran.

    ``scores`` holds one row per request; scores of engines that had already failed are left out.
    """
    rows = remaining_at(scores, readings).filter(F.col("reached") < F.col("last_cycle")).select(
        F.trunc(utc_day("scored_at"), "month").alias("month"), F.greatest("forecast", F.lit(0.0)).alias("predicted"),
        F.least(F.col("last_cycle") - F.col("reached"), F.lit(cap)).alias("actual"),
        (F.col("failure_probability") >= 0.5).alias("called"))
    error, due = F.col("predicted") - F.col("actual"), F.col("actual") <= horizon

    def share(of):
        return F.coalesce(F.try_divide(F.count_if(F.col("called") & due), F.count_if(of)), F.lit(0.0))

    return rows.groupBy("month").agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"),
                                     F.avg(F.abs(error)).alias("mae"), share(F.col("called")).alias("precision"),
                                     share(due).alias("recall"))


def value_counts(trained: DataFrame, scored: DataFrame, sensors=MODELLED_SENSORS) -> DataFrame:
    """How often each sensor value occurs on either side, in ranges of (sensor, value) numbered by ``part``.

    Write the result before use: every evaluation may cut the ranges elsewhere.
    """
    def long(df, side):
        return df.select(*[F.col(s).cast("double") for s in sensors]).unpivot([], list(sensors), "sensor", "value").withColumn("side", F.lit(side))

    both = long(trained, 0).unionByName(long(scored, 1)).filter("value IS NOT NULL AND NOT isnan(value)")
    counts = both.groupBy("sensor", "value").agg(F.count_if(F.col("side") == 0).alias("trained"),
                                                 F.count_if(F.col("side") == 1).alias("scored"))
    return counts.repartitionByRange("sensor", "value").withColumn("part", F.spark_partition_id())


def sensor_drift(counts: DataFrame, sensors=MODELLED_SENSORS) -> DataFrame:
    """Means of both sides and the largest distance between their cumulative distributions, one row per sensor.

    ``counts`` is a stored table of ``value_counts``. Running counts start from those of the ranges before, so no task
    sees all values of a sensor. A side without values has a null mean and no distance.
    """
    before = Window.partitionBy("sensor").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("sensor")
    sums = counts.groupBy("sensor", "part").agg(F.sum("trained").alias("t"), F.sum("scored").alias("s"))
    bases = sums.select("sensor", "part", *[x for c in "ts" for x in (
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before"), F.sum(c).over(every).alias(f"{c}_all"))])
    upto = Window.partitionBy("sensor", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.withColumns({"t": F.sum("trained").over(upto), "s": F.sum("scored").over(upto)}).join(
        F.broadcast(bases), ["sensor", "part"])  # one row per sensor and range
    gap = F.abs(F.try_divide(F.col("t") + F.col("t_before"), F.col("t_all")) - F.try_divide(F.col("s") + F.col("s_before"), F.col("s_all")))
    found = running.groupBy("sensor").agg(
        F.sum("trained").alias("n_train"), F.sum("scored").alias("n_scored"),
        F.try_divide(F.sum(F.col("value") * F.col("trained")), F.sum("trained")).alias("train_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("scored")), F.sum("scored")).alias("scored_mean"), F.max(gap).alias("distance"))
    names = counts.sparkSession.createDataFrame([(s,) for s in sensors], "sensor string")
    return names.join(found, "sensor", "left").fillna(0, ["n_train", "n_scored"])
