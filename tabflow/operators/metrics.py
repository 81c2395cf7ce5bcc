"""Binary-classification metrics from scored rows.

Every metric here is derived from one small table: per model key and distinct score, the number
of rows with label 1 (``pos``) and label 0 (``neg``).  That table is a single aggregation with
map-side combining, so the scored rows are read once and shrink to a few rows per model before
anything else happens; the curve windows then run over distinct scores only.  Continuous scores
have as many of them as rows: ``score_curve`` takes those in ranges, or ``bins`` puts them in buckets.

Curves follow the usual conventions: a threshold ``t`` predicts positive when score >= t, the
ROC curve runs from (0, 0) to (1, 1), and the precision-recall curve starts at recall 0 with
precision ``start_precision`` (1.0 by default).  Areas are trapezoid sums.  A ratio whose
divisor is 0 is null, so a one-class input yields null areas instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.running import with_running_totals


def score_counts(scored: DataFrame, score: str, label: str, by: Sequence[str] = (), bins: int | None = None) -> DataFrame:
    """``(by..., threshold, pos, neg)`` for each distinct (optionally bucketed) score."""
    threshold = F.col(score).cast("double")
    if bins:
        threshold = F.floor(threshold * bins) / float(bins)
    return scored.groupBy(*by, threshold.alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., threshold, pos, neg, tp, fp, p, n, precision, recall, fpr)`` per distinct threshold."""
    running = Window.partitionBy(*by).orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    c = counts.select(
        *by,
        "threshold",
        "pos",
        "neg",
        F.sum("pos").over(running).alias("tp"),
        F.sum("neg").over(running).alias("fp"),
        F.sum("pos").over(whole).alias("p"),
        F.sum("neg").over(whole).alias("n"),
    )
    return c.select(
        "*",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("p")).alias("recall"),
        F.try_divide(F.col("fp"), F.col("n")).alias("fpr"),
    )


def score_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The curve of ``curve`` (without ``pos`` and ``neg``) for scores of any number of distinct values."""
    c = with_running_totals(counts, list(by), [F.desc("threshold")], ["pos", "neg"])
    tp, fp, p, n = (F.col(c) for c in ("upto_pos", "upto_neg", "all_pos", "all_neg"))
    rates = F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, p).alias("recall"), F.try_divide(fp, n).alias("fpr")
    return c.select(*by, "threshold", tp.alias("tp"), fp.alias("fp"), p.alias("p"), n.alias("n"), *rates)


def _trapezoid(points: DataFrame, by: Sequence[str], x: str, y: str, x0: float, y0: float, out: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("threshold"))
    px = F.lag(F.col(x), 1, x0).over(order)
    py = F.lag(F.col(y), 1, y0).over(order)
    area = (F.col(x) - px) * (F.col(y) + py) / 2.0
    return points.select(*by, area.alias("_a")).groupBy(*by).agg(F.sum("_a").alias(out))


def area_under_roc(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., au_roc)``; null when either class is absent."""
    return _trapezoid(curve(counts, by), by, "fpr", "recall", 0.0, 0.0, "au_roc")


def area_under_pr(counts: DataFrame, by: Sequence[str] = (), start_precision: float = 1.0) -> DataFrame:
    """``(by..., au_pr)``; null when no row has label 1."""
    return _trapezoid(curve(counts, by), by, "recall", "precision", 0.0, start_precision, "au_pr")


def confusion(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., tp, fp, fn, tn, n)`` for hard 0/1 predictions used as scores."""
    positive = F.col("threshold") == 1.0
    negative = F.col("threshold") == 0.0
    return counts.groupBy(*by).agg(
        F.sum(F.when(positive, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(positive, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(negative, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(negative, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
    )


def error_rate(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n, error)``: share of rows whose 0/1 prediction differs from the label."""
    wrong = F.when(F.col("threshold") != 1.0, F.col("pos")).otherwise(0) + F.when(F.col("threshold") != 0.0, F.col("neg")).otherwise(0)
    return counts.groupBy(*by).agg(F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum(wrong).alias("_wrong")).select(
        *by, "n", F.try_divide(F.col("_wrong").cast("double"), F.col("n")).alias("error")
    )


def summary(counts: DataFrame, by: Sequence[str] = (), start_precision: float = 1.0) -> DataFrame:
    """``(by..., n, error, au_pr, au_roc)`` in one pass over the curve (0/1 predictions as scores)."""
    order = Window.partitionBy(*by).orderBy(F.desc("threshold"))
    c = curve(counts, by)

    def segment(x: str, y: str, x0: float, y0: float):
        return (F.col(x) - F.lag(F.col(x), 1, x0).over(order)) * (F.col(y) + F.lag(F.col(y), 1, y0).over(order)) / 2.0

    wrong = F.when(F.col("threshold") != 1.0, F.col("pos")).otherwise(0) + F.when(F.col("threshold") != 0.0, F.col("neg")).otherwise(0)
    parts = c.select(
        *by,
        (F.col("pos") + F.col("neg")).alias("_rows"),
        wrong.alias("_wrong"),
        segment("recall", "precision", 0.0, start_precision).alias("_pr"),
        segment("fpr", "recall", 0.0, 0.0).alias("_roc"),
    )
    table = parts.groupBy(*by).agg(F.sum("_rows").alias("n"), F.sum("_wrong").alias("_wrong"), F.sum("_pr").alias("au_pr"), F.sum("_roc").alias("au_roc"))
    return table.select(*by, "n", F.try_divide(F.col("_wrong").cast("double"), F.col("n")).alias("error"), "au_pr", "au_roc")


def leaderboard(counts: DataFrame, by: Sequence[str], tie_break: Sequence[str] | None = None, start_precision: float = 1.0) -> DataFrame:
    """``(position, by..., error, au_pr, au_roc)``: every model, worst validation error first.

    ``tie_break`` orders equal errors (descending), by default the model keys themselves.
    """
    tie_break = list(tie_break) if tie_break is not None else list(by)
    table = summary(counts, by, start_precision)
    order = Window.orderBy(F.desc("error"), *[F.desc(c) for c in tie_break])
    return table.select(F.row_number().over(order).cast("int").alias("position"), *by, "error", "au_pr", "au_roc")
