"""Jobs that evaluate models on the backtest scores submitted by their owners."""

from pyspark.sql import DataFrame, SparkSession

from scorewarden.operators import bootstrap, cutoffs, metrics
from scorewarden.operators.outcomes import PERFORMANCE_THRESHOLDS
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import BACKTEST_SPLITS, Tables

_MODEL_KEYS = ["model_id"]


def benchmark_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare all models on ranking, classification and calibration, including the train-validation AUC gap."""
    tables = Tables(spark, data_dir)
    metrics_df = metrics.evaluate(
        tables.backtest(splits=BACKTEST_SPLITS), [*_MODEL_KEYS, "split"]
    )
    outputs = Outputs.of_job(tables, "benchmark_table", output_dir)
    return outputs.report(
        "benchmark_table",
        metrics.benchmark_table(metrics_df, _MODEL_KEYS),
        *_MODEL_KEYS
    )


def metric_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replicates: int = bootstrap.REPLICATES,
    confidence: float = bootstrap.CONFIDENCE,
) -> DataFrame:
    """Check each model's bootstrap confidence intervals against the performance thresholds and overfitting limit.

    Train and validation rows are resampled separately using the submitted scores; models are not refitted.
    Intervals based on very few defaulters are too narrow. Writes the result to the ``metric_intervals`` report.
    """
    tables = Tables(spark, data_dir)
    replicate_keys = [*_MODEL_KEYS, "replicate"]
    metrics_df = bootstrap.bootstrap_metrics(
        tables.backtest(splits=BACKTEST_SPLITS), [*_MODEL_KEYS, "split"], replicates
    )
    metrics_df = metrics.pivot_metrics_by_split(metrics_df, replicate_keys).filter(
        "validation IS NOT NULL"
    )
    derived_exprs = (
        "2 * validation.auc - 1 AS gini",
        "train.auc - validation.auc AS auc_gap",
    )
    metrics_df = metrics_df.selectExpr(*replicate_keys, "validation.*", *derived_exprs)
    intervals = bootstrap.compute_percentile_intervals(
        metrics_df, _MODEL_KEYS, confidence
    )
    checks = bootstrap.check_policy_limits(
        intervals, PERFORMANCE_THRESHOLDS, {"auc_gap": metrics.MAX_AUC_GAP}
    )
    return Outputs.of_job(tables, "metric_intervals", output_dir).report(
        "metric_intervals", checks, *_MODEL_KEYS, "metric"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's validation ROC curve, which also define its KS chart."""
    return metrics.roc_curve(
        _compute_validation_thresholds(spark, data_dir), _MODEL_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's validation precision-recall curve."""
    return metrics.pr_curve(
        _compute_validation_thresholds(spark, data_dir), _MODEL_KEYS
    )


def ks_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's score threshold with the maximum KS separation between defaulters and non-defaulters."""
    return metrics.find_ks_cutoff(
        _compute_validation_thresholds(spark, data_dir), _MODEL_KEYS
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's default rate by score decile and flag rank-order inversions."""
    return metrics.compute_score_deciles(
        _compute_validation_thresholds(spark, data_dir), _MODEL_KEYS
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, cutoff: float = metrics.DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix on its validation rows."""
    return metrics.confusion_matrix(
        Tables(spark, data_dir).backtest(), _MODEL_KEYS, cutoff
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed default rates in ten score bins."""
    return metrics.calibration_curve(Tables(spark, data_dir).backtest(), _MODEL_KEYS)


def cost_optimal_cutoff(
    spark: SparkSession,
    data_dir: str,
    approved_bad_cost: int = 10,
    declined_good_cost: int = 1,
) -> DataFrame:
    """Find each model's decline threshold with the lowest total misclassification cost."""
    thresholds = _compute_validation_thresholds(spark, data_dir)
    return cutoffs.find_cost_optimal_cutoff(
        thresholds, _MODEL_KEYS, approved_bad_cost, declined_good_cost
    )


def _compute_validation_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.build_threshold_table(
        Tables(spark, data_dir).backtest(), _MODEL_KEYS
    )
