"""Model quality metrics computed as distributed aggregations.

ROC AUC uses MLlib's binary-classification metrics without down-sampling:
scores are grouped by distinct value and cumulated in sorted partitions, so
equal scores form one ROC step (ties count half) and no single task sees all
rows.  The remaining metrics are plain aggregates.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def roc_auc(df: DataFrame, score: Column | str, label: Column | str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label`` (ties half)."""
    data = df.select(_col(score).cast("double").alias("score"),
                     _col(label).cast("double").alias("label"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(data))


def log_loss(df: DataFrame, prob: Column | str, label: Column | str, eps: float = 1e-15) -> float:
    """Mean negative log-likelihood of 0/1 labels under predicted probabilities."""
    p = F.least(F.greatest(_col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = _col(label).cast("double")
    return float(df.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0])


def confusion(df: DataFrame, predicted: Column, label: Column | str) -> dict[str, int]:
    """tp, fp, tn, fn of a boolean prediction against a 0/1 label."""
    y = _col(label) == 1
    r = df.agg(F.count(F.when(predicted & y, 1)).alias("tp"),
               F.count(F.when(predicted & ~y, 1)).alias("fp"),
               F.count(F.when(~predicted & ~y, 1)).alias("tn"),
               F.count(F.when(~predicted & y, 1)).alias("fn")).first()
    return {k: int(r[k]) for k in ("tp", "fp", "tn", "fn")}


def precision_recall_f1(c: dict[str, int]) -> tuple[float | None, float | None, float | None]:
    tp, fp, fn = c["tp"], c["fp"], c["fn"]
    precision = tp / (tp + fp) if tp + fp else None
    recall = tp / (tp + fn) if tp + fn else None
    if precision is None or recall is None or precision + recall == 0:
        f1 = None
    else:
        f1 = 2 * precision * recall / (precision + recall)
    return precision, recall, f1
