"""Population stability index (PSI) for measuring drift between an expected and an actual sample.

The calculation has three steps: ``fit_baseline_bins`` fits bins on the expected sample, ``bin_counts``
counts actual values per bin, and ``psi`` compares the bin shares. Counts are additive, so a streaming
job can update them incrementally and compute the index at any time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.operators.frames import (
    checkpoint,
    join_groups,
    join_lookup,
    unpivot_features,
)
from scorewarden.operators.quantiles import exact_quantiles

DECILES = 10

# Replaces a share of 0 to avoid log(0).
EMPTY_BIN_SHARE = 0.0001

# Conventional PSI thresholds for model validation and monthly monitoring.
MONITOR_PSI = 0.10
ALERT_PSI = 0.20
REVALIDATE_PSI = 0.25

# Storage schemas for per-feature baselines and bin counts, excluding any extra grouping columns.
BASELINE_SCHEMA = "feature string, edges array<double>, expected array<bigint>"
BIN_COUNT_SCHEMA = "feature string, bin_no int, n bigint"


@dataclass(frozen=True)
class Baseline:
    """Fixed reference bins: ascending ``edges`` and ``expected`` bin counts for each ``keys`` group."""

    table: DataFrame
    keys: tuple[str, ...]
    max_bins: int = DECILES


def fit_baseline_bins(
    expected_df: DataFrame, keys: Sequence[str], num_bins: int = DECILES
) -> Baseline:
    """Bin ``value`` per group, using its distinct exact quantiles (including min and max) as edges."""
    quantiles_df = exact_quantiles(
        expected_df, keys, [Fraction(k, num_bins) for k in range(num_bins + 1)]
    )
    counts_sql = """
        transform(slice(below, 2, size(below)),
                  (upto, i) -> IF(i = size(below) - 2, n, upto) - below[i])"""
    baseline_df = (
        quantiles_df.withColumn(
            "points", F.expr("array_distinct(arrays_zip(quantiles, counts_below))")
        )
        .withColumns(
            {"edges": F.col("points.quantiles"), "below": F.col("points.counts_below")}
        )
        .select(*keys, "edges", F.expr(counts_sql).alias("expected"))
    )
    return Baseline(checkpoint(baseline_df), tuple(keys), num_bins)


def quantile_edges(baseline: Baseline) -> DataFrame:
    """Return one row per baseline bin edge, with a 1-based ``edge_no``."""
    edges_df = baseline.table.select(
        *baseline.keys, F.posexplode("edges").alias("edge_no", "edge")
    )
    return edges_df.withColumn("edge_no", F.col("edge_no") + 1)


def bin_counts(
    actual_df: DataFrame,
    baseline: Baseline,
    by: Sequence[str] = (),
    open_ends: bool = False,
) -> DataFrame:
    """Bin ``value`` and count rows per baseline group, ``by`` group and ``bin_no``.

    Bins are ``[low, high)``, except the last, which is closed. Missing values are counted in a NULL bin,
    as are out-of-range values unless ``open_ends`` assigns them to the outer bins.
    """
    unbinned_condition = "value IS NULL OR edges IS NULL OR size(edges) = 0"
    if not open_ends:
        unbinned_condition += (
            " OR value < get(edges, 0) OR value > get(edges, size(edges) - 1)"
        )
    when_clauses = " ".join(
        f"WHEN value < get(edges, {k}) THEN {k}" for k in range(1, baseline.max_bins)
    )
    bin_no_sql = f"CASE WHEN {unbinned_condition} THEN NULL {when_clauses} ELSE size(edges) - 1 END"
    return (
        join_lookup(
            actual_df, baseline.table, baseline.keys, "left", baseline.table.count()
        )
        .groupBy(*by, *baseline.keys, F.expr(bin_no_sql).alias("bin_no"))
        .agg(F.count("*").alias("n"))
    )


def compute_bin_shares(
    counts_df: DataFrame, baseline: Baseline, by: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Return the expected and actual counts and shares for every bin, including empty bins."""
    return _join_counts_to_baseline(counts_df, baseline, by, how).select(
        *by, *baseline.keys, F.inline("bins")
    )


def psi(
    counts_df: DataFrame, baseline: Baseline, by: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Return each group's ``psi``, actual row count ``n`` and ``binned`` row count.

    PSI is 0 if there are no bins and NULL if no actual value falls in a bin. The join type ``how`` keeps
    groups found in the actual sample ('left'), both samples ('inner') or either sample ('full').
    """
    psi_col = F.aggregate(
        "bins",
        F.lit(0.0),
        lambda acc, b: acc + psi_term(b.actual_share, b.expected_share),
    )
    return _join_counts_to_baseline(counts_df, baseline, by, how).select(
        *by, *baseline.keys, "n", "binned", psi_col.alias("psi")
    )


def compute_feature_psi(
    expected_df: DataFrame,
    actual_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    how: str = "full",
) -> DataFrame:
    """Compute ``psi`` and its validation ``status`` per feature and group from two wide-format DataFrames."""
    baseline = fit_baseline_bins(
        unpivot_features(expected_df, features, by), [*by, "feature"]
    )
    counts_df = bin_counts(unpivot_features(actual_df, features, by), baseline)
    return psi(counts_df, baseline, how=how).select(
        *by, "feature", "psi", validation_status()
    )


def compute_open_ended_psi(
    actual_df: DataFrame, baseline: Baseline, by: Sequence[str]
) -> DataFrame:
    """Compute PSI with unbounded outer bins; NULL if either sample has no values."""
    psi_df = psi(bin_counts(actual_df, baseline, by, open_ends=True), baseline, by)
    return psi_df.select(
        *by, *baseline.keys, F.expr("IF(binned > 0, psi, NULL) AS psi")
    )


def compute_categorical_psi(
    expected_df: DataFrame, actual_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute PSI between two long-format samples with one bin per value; NULL if either has no values.

    Deciles of a binary flag or sparse count collapse into a single bin, which would hide any drift.
    """
    group_cols = [*by, "feature"]
    expected_counts_df = checkpoint(
        expected_df.groupBy("feature", "value").agg(F.count("value").alias("was"))
    )
    actual_counts_df = checkpoint(
        actual_df.groupBy(*group_cols, "value").agg(F.count("value").alias("now"))
    )
    totals_df = (
        actual_counts_df.groupBy(*group_cols)
        .agg(F.sum("now").alias("now_total"))
        .join(
            expected_counts_df.groupBy("feature").agg(F.sum("was").alias("was_total")),
            "feature",
            "left",
        )
    )
    bins_df = (
        totals_df.join(expected_counts_df, "feature")
        .unionByName(
            join_groups(totals_df, actual_counts_df, group_cols),
            allowMissingColumns=True,
        )
        .groupBy(*group_cols, "value", "now_total", "was_total")
        .agg(F.sum("now").alias("now"), F.sum("was").alias("was"))
    )
    bin_psi = psi_term(
        floored_share(F.col("now"), F.col("now_total")),
        floored_share(F.col("was"), F.col("was_total")),
    )
    return bins_df.groupBy(*group_cols).agg(F.sum(bin_psi).alias("psi"))


def floored_share(count: Column, total: Column) -> Column:
    """Return a bin's share, using ``EMPTY_BIN_SHARE`` for an empty bin and NULL for an empty sample."""
    return F.when(count > 0, count / total).when(total > 0, EMPTY_BIN_SHARE)


def psi_term(actual_share: Column, expected_share: Column) -> Column:
    """Return one bin's contribution to the PSI."""
    return (actual_share - expected_share) * F.log(actual_share / expected_share)


def validation_status() -> Column:
    """Map ``psi`` to a ``status`` using the validation thresholds. NULL gets the most severe status."""
    psi_col = F.col("psi")
    status = F.when(psi_col < MONITOR_PSI, "Stable").when(
        psi_col < REVALIDATE_PSI, "Monitor"
    )
    return status.otherwise("Re-validate").alias("status")


def monitoring_status() -> Column:
    """Map ``psi`` to a ``status`` using the monthly monitoring thresholds. NULL gets the most severe status."""
    psi_col = F.col("psi")
    status = F.when(psi_col <= ALERT_PSI, "OK").when(psi_col <= REVALIDATE_PSI, "Alert")
    return status.otherwise("Re-validate").alias("status")


def _join_counts_to_baseline(
    counts_df: DataFrame, baseline: Baseline, by: Sequence[str], how: str
) -> DataFrame:
    """Join counts to the baseline, returning one row per group with a ``bins`` array of up to ``max_bins`` structs."""

    def build_bin_struct(expected_n: Column, i: Column) -> Column:
        actual_n = F.coalesce(F.try_element_at("actual", i + 1), F.lit(0))
        return F.struct(
            (i + 1).alias("bin_no"),
            F.get("edges", i).alias("bin_low"),
            F.get("edges", i + 1).alias("bin_high"),
            expected_n.alias("expected_n"),
            actual_n.alias("actual_n"),
            floored_share(expected_n, F.col("expected_total")).alias("expected_share"),
            floored_share(actual_n, F.col("binned")).alias("actual_share"),
        )

    actual_df = counts_df.groupBy(*by, *baseline.keys).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n) FILTER (WHERE bin_no IS NOT NULL) AS binned"),
        F.expr(
            "map_from_entries(collect_list((bin_no, n)) FILTER (WHERE bin_no > 0)) AS actual"
        ),
    )
    return (
        join_groups(actual_df, baseline.table, baseline.keys, how)
        .withColumn(
            "expected_total", F.expr("aggregate(expected, 0L, (total, n) -> total + n)")
        )
        .withColumn(
            "bins", F.transform(F.coalesce("expected", F.array()), build_bin_struct)
        )
    )
