"""Descriptive statistics and histograms."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.operators.frames import (
    aggregate_features,
    broadcast_if_small,
    unpivot_features,
)
from scorewarden.operators.quantiles import exact_quantiles

HISTOGRAM_BINS = 60

# The rank error of Spark's quantile sketch is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000

_SAMPLE_STD = "CASE WHEN n_present > 1 THEN population_std * sqrt(n_present / (n_present - 1)) END"
_SAMPLE_SKEWNESS = """
    CASE WHEN n_present < 3 THEN NULL
         WHEN min_value = max_value THEN 0D
         ELSE skewness * sqrt(n_present * (n_present - 1D)) / (n_present - 2) END"""


def class_balance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and the default rate per group and ``split``, plus an 'all' rollup across splits."""
    return (
        df.groupingSets([[*by, "split"], list(by)], *by, "split")
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("defaulters"))
        .fillna({"split": "all"})
        .selectExpr(
            "*", "n - defaulters AS non_defaulters", "defaulters / n AS default_rate"
        )
    )


def compute_moments(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, mean, range, population standard deviation and moment skewness of ``value``.

    Constant groups are special-cased to return their exact value as the mean and a standard deviation
    of 0, because merging partial aggregates can introduce floating-point error.
    """
    is_constant = "min(value) = max(value)"
    return values.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr("count(value) AS n_present"),
        F.expr(f"IF({is_constant}, min(value), avg(value)) AS mean"),
        F.expr(f"IF({is_constant}, 0D, stddev_pop(value)) AS population_std"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("skewness(value) AS skewness"),
    )


def feature_profile(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's percent missing, mean, sample standard deviation, range and bias-corrected skewness."""
    return compute_moments(unpivot_features(df, features, by), [*by, "feature"]).select(
        *by,
        "feature",
        "n_present",
        F.expr("100 * (n - n_present) / n AS missing_pct"),
        "mean",
        F.expr(_SAMPLE_STD).alias("std"),
        "min_value",
        "max_value",
        F.expr(_SAMPLE_SKEWNESS).alias("skewness"),
    )


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate each feature's percentiles in one pass. Each ``estimate`` is one of its ``n`` observed values."""
    fractions = sql.array(sql.double(percentile / 100) for percentile in percentiles)

    def build_agg_exprs(name: str) -> dict[str, str]:
        value = sql.present(name)
        return {
            "n": f"count({value})",
            "estimate": f"percentile_approx({value}, {fractions}, {SKETCH_ACCURACY})",
        }

    return (
        aggregate_features(df, features, build_agg_exprs, by)
        .filter("n > 0")
        .withColumn("pct", F.lit(list(percentiles)))
        .select(*by, "feature", "n", F.inline(F.arrays_zip("pct", "estimate")))
        .select(*by, "feature", "pct", "n", "estimate")
    )


def compute_histogram(
    df: DataFrame, features: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each feature's non-null values in equal-width bins from its minimum to its maximum."""
    values = unpivot_features(df, features).filter("value IS NOT NULL")
    ranges = values.groupBy("feature").agg(
        F.expr("min(value) low"), F.expr("max(value) high")
    )
    return _count_equal_width_bins(values, ranges, bins)


def compute_clipped_histogram(
    df: DataFrame,
    features: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    percentile: int = 99,
) -> DataFrame:
    """Compute a histogram clipped at an upper percentile, with the unclipped mean and median."""
    values = unpivot_features(df, features).filter("value IS NOT NULL")
    fractions = [Fraction(0), Fraction(percentile, 100), Fraction(1, 2)]
    means = values.groupBy("feature").agg(F.avg("value").alias("mean"))
    ranges = (
        exact_quantiles(values, ["feature"], fractions)
        .join(means, "feature")
        .selectExpr(
            "feature",
            "quantiles[0] low",
            "quantiles[1] high",
            "mean",
            "quantiles[2] median",
        )
    )
    return _count_equal_width_bins(values, ranges, bins)


def _count_equal_width_bins(
    values: DataFrame, ranges: DataFrame, bins: int
) -> DataFrame:
    """Count values per ``[low, high)`` bin. The last bin also includes values at or above its upper edge."""

    def bin_edge(index_expr: str) -> Column:
        return F.expr(
            f"IF({index_expr} = {bins}, high, low + (high - low) * ({index_expr}) / {bins})"
        )

    ranges = broadcast_if_small(ranges)
    nearest_edge_expr = f"IF(low < high, int((least(value, high) - low) / (high - low) * {bins} + 0.5D), 0)"
    # Rounding error can put a value near an edge in the wrong bin, so compare it with the nearest edge directly.
    bin_no = F.col("nearest") + (F.col("value") >= bin_edge("nearest")).cast("int")
    counts = (
        values.join(ranges, "feature")
        .withColumn("nearest", F.expr(nearest_edge_expr))
        .groupBy("feature", F.least(bin_no, F.lit(bins)).alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn(
        "bin_no", F.expr(f"explode(sequence(1, IF(low < high, {bins}, 1)))")
    )
    return all_bins.join(counts, ["feature", "bin_no"], "left").select(
        "feature",
        "bin_no",
        bin_edge("bin_no - 1").alias("bin_low"),
        bin_edge("bin_no").alias("bin_high"),
        F.coalesce("count", F.lit(0)).alias("n"),
        *ranges.drop("feature", "low", "high").columns,
    )
