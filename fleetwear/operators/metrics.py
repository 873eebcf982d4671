"""Model evaluation as aggregates: regression error, classification counts, exact ROC and PR areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.operators.ranking import value_counts_with_offsets


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """n_rows, rmse, mae and r2 (1 - MSE / population variance of actual; null when that is 0)."""
    e = F.col(actual) - F.col(predicted)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.nullif(F.var_pop(actual), F.lit(0.0)))).alias("r2"),
    )


def classification_metrics(df: DataFrame, label: str = "label", probability: str = "probability",
                           threshold: float = 0.5) -> DataFrame:
    """Confusion counts at p >= threshold and precision, recall, F1 of class 1 (0 on an empty denominator)."""
    y = F.col(label) == 1
    hit = F.col(probability) >= threshold
    counts = df.agg(F.count_if(y & hit).alias("tp"), F.count_if(~y & hit).alias("fp"),
                    F.count_if(y & ~hit).alias("fn"), F.count_if(~y & ~hit).alias("tn"))

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double")), F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select("tp", "fp", "fn", "tn", ratio(tp, tp + fp).alias("precision"),
                         ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def _score_table(df: DataFrame, label: str, probability: str) -> DataFrame:
    return value_counts_with_offsets(
        df.select(F.col(probability).alias("p"), (F.col(label) == 1).cast("long").alias("y")), "p",
        {"pos": F.col("y"), "neg": F.lit(1) - F.col("y")})


def roc_auc(df: DataFrame, label: str = "label", probability: str = "probability") -> DataFrame:
    """Exact ROC AUC with ties counted half: n_pos, n_neg, auc (null when a class is empty)."""
    t = _score_table(df, label, probability)
    agg = t.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"))
    return agg.select(F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
                      F.try_divide(F.col("_wins"), F.nullif(F.col("n_pos") * F.col("n_neg"), F.lit(0)).cast("double"))
                      .alias("auc"))


def average_precision(df: DataFrame, label: str = "label", probability: str = "probability") -> DataFrame:
    """Area under the precision-recall curve as average precision over distinct thresholds (null without positives)."""
    t = _score_table(df, label, probability)
    totals = t.agg(F.sum("pos").alias("_np"), F.sum("neg").alias("_nn"))
    j = t.crossJoin(F.broadcast(totals))
    tp_at = F.col("_np") - F.col("pos_below")          # positives with p >= this value
    fp_at = F.col("_nn") - F.col("neg_below")
    term = F.col("pos") / F.col("_np") * tp_at / (tp_at + fp_at)
    return j.agg(F.sum(F.when(F.col("_np") > 0, term)).alias("pr_auc"))


def classification_board_metrics(df: DataFrame, label: str = "label", probability: str = "probability",
                                 threshold: float = 0.5) -> DataFrame:
    """Log loss (p clipped to [1e-15, 1 - 1e-15]), average precision, mean per-class error, MSE and RMSE."""
    y = F.col(label).cast("double")
    q = F.least(F.greatest(F.col(probability), F.lit(1e-15)), F.lit(1 - 1e-15))
    hit = F.col(probability) >= threshold
    base = df.agg(
        (-F.avg(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("logloss"),
        F.try_divide(F.count_if((y == 1) & ~hit).cast("double"), F.nullif(F.count_if(y == 1), F.lit(0)).cast("double"))
        .alias("_e1"),
        F.try_divide(F.count_if((y == 0) & hit).cast("double"), F.nullif(F.count_if(y == 0), F.lit(0)).cast("double"))
        .alias("_e0"),
        F.avg((F.col(probability) - y) * (F.col(probability) - y)).alias("mse"),
    )
    ap = average_precision(df, label, probability)
    out = base.crossJoin(ap)
    per_class = F.expr("aggregate(filter(array(_e0, _e1), x -> x IS NOT NULL), 0D, (a, x) -> a + x)") / \
        F.expr("size(filter(array(_e0, _e1), x -> x IS NOT NULL))")
    return out.select("logloss", "pr_auc", per_class.alias("mean_per_class_error"), "mse",
                      F.sqrt("mse").alias("rmse"))


def regression_board_metrics(df: DataFrame, model: str = "model", actual: str = "actual",
                             predicted: str = "prediction") -> DataFrame:
    """Per model: MSE, RMSLE (predictions clamped at 0) and mean residual deviance (equal to MSE)."""
    e = F.col(actual) - F.col(predicted)
    le = F.log1p(F.greatest(F.col(predicted), F.lit(0.0))) - F.log1p(F.col(actual))
    return df.groupBy(model).agg(F.avg(e * e).alias("mse"), F.sqrt(F.avg(le * le)).alias("rmsle")) \
        .withColumn("mean_residual_deviance", F.col("mse"))
