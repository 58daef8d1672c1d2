"""Exact ranking, classification and calibration metrics of a scored table, for any grouping.

All ranking metrics and curves use the output of ``build_threshold_table``. Grouping by score first
gives tied scores half credit and reduces heavily tied data before the shuffle. Any numeric column
can be used as the ``score`` and any 0/1 column as the ``label``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import rate_difference, round_half_even
from scorewarden.operators.frames import checkpoint, join_groups, join_lookup
from scorewarden.operators.profile import SKETCH_ACCURACY
from scorewarden.operators.running import add_running_totals

# Scores at or above this threshold predict default.
DECISION_THRESHOLD = 0.5

# The largest train-minus-validation AUC that does not count as overfitting.
MAX_AUC_GAP = 0.03

CALIBRATION_BINS = 10

# Number of quantiles approximating each class's score distribution; the error is at most 1 / (2 * points).
_SKETCH_POINTS = 1000


def build_threshold_table(
    scored: DataFrame, by: Sequence[str], score: str = "score", label: str = LABEL
) -> DataFrame:
    """Return one row per group and distinct score (``threshold``), with ``point_no`` in descending score order.

    ``bad`` and ``good`` count the defaulters and non-defaulters at that score, ``tp`` and ``fp`` those
    at or above it, and ``bad_total`` and ``good_total`` those in the group. Point 0 has a NULL
    threshold, at which no rows are predicted to default.
    """
    label_col = F.col(sql.quoted(label))
    score_counts = scored.groupBy(*by, F.col(sql.quoted(score)).alias("threshold")).agg(
        F.sum(label_col).alias("bad"),
        F.sum(1 - label_col).alias("good"),
        F.lit(1).alias("point"),
    )
    return (
        add_running_totals(score_counts, by, "threshold", ["bad", "good", "point"])
        .withColumnsRenamed(
            {"bad_so_far": "tp", "good_so_far": "fp", "point_so_far": "point_no"}
        )
        .drop("point", "point_total")
    )


def auc() -> Column:
    """Aggregate a threshold table to AUC, the probability that a defaulter outscores a non-defaulter."""
    return F.expr(
        "try_divide(sum(good * (tp - bad / 2)), double(sum(bad)) * sum(good))"
    )


def f_beta(beta: float = 2.0) -> Column:
    """Return the F-beta score from the ``tp``, ``fp`` and ``fn`` columns, or 0 where it is undefined."""
    weighted_tp = (1 + beta**2) * F.col("tp")
    return F.coalesce(
        F.try_divide(weighted_tp, weighted_tp + beta**2 * F.col("fn") + F.col("fp")),
        F.lit(0.0),
    )


def compute_model_metrics(
    thresholds: DataFrame, by: Sequence[str], cutoff: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute counts, AUC, KS, Gini, average precision, F2 and Brier per group of a threshold table.

    ``ks_reversed`` is the KS of the negated score. The ranking metrics are NULL unless the group
    contains both classes.
    """
    is_declined = f"threshold >= {sql.double(cutoff)}"
    totals = thresholds.groupBy(*by).agg(
        F.expr("sum(bad + good) AS n"),
        F.expr("sum(bad) AS defaulters"),
        auc().alias("auc"),
        F.max(_tpr_minus_fpr()).alias("ks"),
        F.max(rate_difference("fp", "good_total", "tp", "bad_total")).alias(
            "ks_reversed"
        ),
        F.expr("sum(bad * try_divide(tp, tp + fp)) AS precisions"),
        F.expr(f"sum(IF({is_declined}, bad, 0)) AS tp"),
        F.expr(f"sum(IF({is_declined}, good, 0)) AS fp"),
        F.expr(f"sum(IF({is_declined}, 0, bad)) AS fn"),
        F.expr(
            "sum(bad * pow(1 - threshold, 2) + good * pow(threshold, 2)) AS squared_error"
        ),
    )
    return totals.select(
        *by,
        "n",
        "defaulters",
        "auc",
        "ks",
        "ks_reversed",
        F.expr("2 * auc - 1 AS gini"),
        F.expr("IF(auc IS NULL, NULL, precisions / defaulters) AS average_precision"),
        f_beta(2).alias("f2"),
        F.expr("squared_error / n AS brier"),
    )


def evaluate(
    scored: DataFrame, by: Sequence[str], score: str = "score", label: str = LABEL
) -> DataFrame:
    """Build the threshold table for a scored table and run ``compute_model_metrics`` on it."""
    return compute_model_metrics(build_threshold_table(scored, by, score, label), by)


def benchmark_table(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each model's rounded validation metrics, train AUC and train-validation AUC gap.

    ``metrics`` is the output of ``compute_model_metrics`` grouped by ``by`` and ``split``.
    """
    metric_names = ("auc", "ks", "gini", "average_precision", "f2", "brier")
    auc_gap = F.col("train.auc") - round_half_even("validation.auc")
    return (
        pivot_metrics_by_split(metrics, by)
        .filter("validation IS NOT NULL")
        .select(
            *by,
            "validation.n",
            *(
                round_half_even(f"validation.{name}").alias(name)
                for name in metric_names
            ),
            round_half_even("train.auc").alias("train_auc"),
            round_half_even(auc_gap).alias("auc_gap"),
        )
    )


def pivot_metrics_by_split(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot metrics on ``split`` into one row per group with ``train`` and ``validation`` structs."""
    metrics_struct = F.struct(*metrics.drop(*by, "split").columns)
    return metrics.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("split") == split, metrics_struct)).alias(split)
            for split in ("train", "validation")
        )
    )


def roc_curve(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every point of the ROC curve."""
    return thresholds.select(
        *by, "point_no", "threshold", "tp", "fp", *_roc_rate_columns()
    )


def pr_curve(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every point of the precision-recall curve for groups with at least one defaulter."""
    return thresholds.filter("bad_total > 0").select(
        *by,
        "point_no",
        "threshold",
        F.expr("IF(point_no = 0, 1D, tp / (tp + fp)) AS precision_rate"),
        F.expr("tp / bad_total AS recall_rate"),
        F.expr("bad_total / (bad_total + good_total) AS prevalence"),
    )


def find_ks_cutoff(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the threshold that maximises the true-positive rate minus the false-positive rate.

    Gaps are compared as exact integers, and ties are broken by the highest threshold.
    """
    scaled_gap = (
        "CAST(tp AS DECIMAL(18)) * good_total - CAST(fp AS DECIMAL(18)) * bad_total"
    )
    point = F.struct(_tpr_minus_fpr().alias("ks"), "threshold", *_roc_rate_columns())
    return (
        thresholds.filter("bad_total > 0 AND good_total > 0")
        .filter("bad > 0 OR point_no = 0")
        .groupBy(*by)
        .agg(F.max_by(point, F.expr(f"struct({scaled_gap}, -point_no)")).alias("best"))
        .select(*by, "best.*")
    )


def ks_curve(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return TPR, FPR and their ``gap`` at every threshold, flagging the KS cutoff as ``peak``."""
    peaks = find_ks_cutoff(thresholds, by).select(*by, F.col("threshold").alias("peak"))
    return join_lookup(thresholds, peaks, by).select(
        *by,
        "threshold",
        *_roc_rate_columns(),
        _tpr_minus_fpr().alias("gap"),
        F.expr("threshold <=> peak AS peak"),
    )


def compute_score_deciles(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute default rates by score decile, riskiest first; tied scores are assigned by their midrank.

    ``captured`` is the cumulative share of defaulters through this decile, and ``inversion`` flags a
    decile with a higher default rate than the preceding, riskier one.
    """
    decile = "1 + (10 * (tp + fp) - 5 * (bad + good)) DIV (bad_total + good_total)"
    deciles = (
        thresholds.filter("point_no > 0")
        .groupBy(*by, F.expr(f"int({decile}) AS decile"))
        .agg(
            F.expr("sum(bad + good) AS n"),
            F.expr("min(threshold) AS min_score"),
            F.expr("max(threshold) AS max_score"),
            F.expr("sum(bad) / sum(bad + good) AS default_rate"),
            F.expr("try_divide(max(tp), max(bad_total)) AS captured"),
        )
    )
    previous_rate = F.lag("default_rate", default=1.0).over(
        Window.partitionBy(*by).orderBy("decile")
    )
    return deciles.withColumn("inversion", F.col("default_rate") > previous_rate)


def confusion_matrix(
    scored: DataFrame,
    by: Sequence[str],
    cutoff: float = DECISION_THRESHOLD,
    score: str = "score",
    label: str = LABEL,
) -> DataFrame:
    """Compute the confusion matrix and F2, where a score of at least ``cutoff`` predicts default."""
    predicted = F.col(sql.quoted(score)) >= cutoff
    defaulted = F.col(sql.quoted(label)) == 1
    counts = scored.groupBy(*by).agg(
        F.count_if(~predicted & ~defaulted).alias("tn"),
        F.count_if(predicted & ~defaulted).alias("fp"),
        F.count_if(~predicted & defaulted).alias("fn"),
        F.count_if(predicted & defaulted).alias("tp"),
    )
    return counts.withColumn("f2", f_beta(2))


def calibration_curve(
    scored: DataFrame,
    by: Sequence[str],
    num_bins: int = CALIBRATION_BINS,
    score: str = "score",
    label: str = LABEL,
) -> DataFrame:
    """Compute mean score and default rate in equal-width score bins ``(low, high]``; bin 1 includes 0."""
    score = sql.quoted(score)
    when_clauses = " ".join(
        f"WHEN {score} <= {sql.double(k / num_bins)} THEN {k}"
        for k in range(1, num_bins + 1)
    )
    return scored.groupBy(*by, F.expr(f"CASE {when_clauses} END").alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.avg(score).alias("mean_score"),
        F.avg(sql.quoted(label)).alias("default_rate"),
    )


def approx_ranking_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact counts, and AUC and KS to within 0.002, in one pass that shuffles only sketches.

    Each class is approximated by evenly spaced quantiles of its scores. The CDF error is at most
    0.0007 regardless of skew or ties, and the error in each metric is at most twice that.
    """
    probabilities = sql.array(
        sql.double((k + 0.5) / _SKETCH_POINTS) for k in range(_SKETCH_POINTS)
    )
    sketches = checkpoint(
        scored.groupBy(*by, LABEL).agg(
            F.count("*").alias("n"),
            F.expr(
                f"percentile_approx(score, {probabilities}, {SKETCH_ACCURACY})"
            ).alias("scores"),
        )
    )
    counts = sketches.groupBy(*by).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col(LABEL)).alias("defaulters")
    )
    estimates = evaluate(sketches.withColumn("score", F.explode("scores")), by)
    return join_groups(counts, estimates.select(*by, "auc", "ks"), by)


def _roc_rate_columns() -> list[Column]:
    return [
        F.expr("try_divide(tp, bad_total) AS tpr"),
        F.expr("try_divide(fp, good_total) AS fpr"),
    ]


def _tpr_minus_fpr() -> Column:
    return rate_difference("tp", "bad_total", "fp", "good_total")
