"""Jobs over scoring requests that need no model: flattening, validation and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwear.operators import quality
from fleetwear.sources import requests as req
from fleetwear.sources import tables


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.flatten_requests(tables.load(spark, data_dir, "score_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_requests(tables.load(spark, data_dir, "score_requests"))


def unscorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.request_status(tables.load(spark, data_dir, "score_requests"))


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every scorable request, each request seeing only its own readings.

    Rows are ordered by array position; warm-up rows (the first 10 of each window) are dropped and
    ``cycle_norm`` divides by the window's own largest cycle.
    """
    from pyspark.sql import functions as F

    from fleetwear.operators import features as fe
    from fleetwear.schema import feature_manifest
    reqs = quality.distinct_requests(tables.load(spark, data_dir, "score_requests"))
    valid = reqs.filter(F.size(quality.request_reasons()) == 0)
    feats = fe.window_features(req.flatten_requests(valid, dedupe=False))
    return feats.select("request_id", "engine_id", "pos", "cycle", *feature_manifest())
