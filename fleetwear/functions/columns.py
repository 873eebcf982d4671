"""Reusable Column expressions. All run inside the JVM, so they stay within whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwear.schema import ACTIONS, DEFAULT_CRITICAL, DEFAULT_WARNING

# A decimal number as plain text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Tokens of a reading line: maximal runs of characters other than space and tab.
TOKEN_PATTERN = r"[^ \t]+"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so comparisons and aggregates treat it as missing."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c) -> Column:
    """NaN and infinities become NULL."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_decimal(token) -> Column:
    """A decimal token as the nearest double; NULL when it is not decimal text or not finite."""
    t = col(token)
    value = F.when(t.rlike(DECIMAL_PATTERN), t).try_cast("double")
    return finite_or_null(value)


def parse_integer(token) -> Column:
    t = col(token)
    return F.when(t.rlike(INTEGER_PATTERN), t).try_cast("bigint")


def tokens(text) -> Column:
    return F.regexp_extract_all(col(text), F.lit(TOKEN_PATTERN), 0)


def anomaly_level(score, warning, critical) -> Column:
    """high at or above critical, medium at or above warning, else low; a NULL or NaN score is low."""
    s = nan_to_null(score)
    return (F.when(s >= col(critical), F.lit("high"))
            .when(s >= col(warning), F.lit("medium"))
            .otherwise(F.lit("low")))


def alert_level(forecast, probability, level) -> Column:
    """First matching rule wins: CRITICAL, then WARNING, else NORMAL. All cuts are strict."""
    f, p, lv = col(forecast), col(probability), col(level)
    return (F.when((p > 0.7) & ((f < 8) | (lv == "high")), F.lit("CRITICAL"))
            .when(((f < 15) & (p > 0.5)) | lv.isin("medium", "high"), F.lit("WARNING"))
            .otherwise(F.lit("NORMAL")))


def recommended_action(level) -> Column:
    lv = col(level)
    return (F.when(lv == "CRITICAL", F.lit(ACTIONS["CRITICAL"]))
            .when(lv == "WARNING", F.lit(ACTIONS["WARNING"]))
            .otherwise(F.lit(ACTIONS["NORMAL"])))


def threshold_defaults(warning="warning", critical="critical") -> tuple[Column, Column]:
    return (F.coalesce(col(warning), F.lit(DEFAULT_WARNING)), F.coalesce(col(critical), F.lit(DEFAULT_CRITICAL)))


def utc_floor(ts, seconds: int) -> Column:
    """Start of the tumbling bucket of ``seconds`` holding ``ts``, aligned to UTC midnight."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / step) * step)


def utc_day(ts) -> Column:
    """The UTC calendar day of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / 86_400_000_000).cast("int"))


def clean_method(c="method") -> Column:
    return F.upper(F.trim(col(c)))


def endpoint_path(c="endpoint") -> Column:
    """The endpoint without its query string."""
    return F.substring_index(col(c), "?", 1)


def iso_instant(text) -> Column:
    """ISO-8601 text with an offset, read as an instant."""
    return F.try_to_timestamp(col(text))
