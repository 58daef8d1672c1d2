"""Root cause analysis for drift alerts: find the population slices that explain them.

A slice fixes the values of some dimensions, such as portfolio and branch, and leaves the others unconstrained. Its
contribution to an alert is the drop in the population stability index (PSI) when it is excluded from both samples.

Each sample is read once and aggregated to bin counts per cell (a combination of values of all dimensions). The
search then fixes one more dimension per level. A sub-slice cannot have more rows than its parent, so slices below
the minimum support are pruned before the next level (Beyer and Ramakrishnan, "Bottom-Up Computation of Sparse and
Iceberg Cubes", 1999). At 1% minimum support, an alert has at most 100 slices for any one set of dimensions.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.functions.numeric import rounded_sort_key
from scorewarden.operators import stability
from scorewarden.operators.frames import (
    broadcast_if_small,
    checkpoint,
    join_groups,
    join_lookup,
    union_all,
)

MIN_SUPPORT_PERCENT = 1.0

_SAMPLES = ("expected", "actual")
# PSI values that are equal to this many decimal places get the same rank.
_DECIMALS = 9


def find_drift_root_causes(
    expected: DataFrame,
    actual: DataFrame,
    baseline: stability.Baseline,
    by: Sequence[str],
    dimensions: Sequence[str],
    min_support_pct: float = MIN_SUPPORT_PERCENT,
) -> DataFrame:
    """Rank the slices that meet the minimum support, for each group whose ``psi`` triggers an alert.

    Both samples are in long format, and support is measured on ``actual``. Unconstrained dimensions are NULL in
    the result. An input row with a NULL dimension belongs only to slices that leave that dimension unconstrained.

    Returns each slice's binned value counts (``expected_n``, ``actual_n``), its own ``slice_psi``, the PSI with
    the slice excluded (``psi_without``), and its rank by ascending ``psi_without`` (``place``). A PSI is NULL if
    either of its samples is empty.
    """
    alert_keys = [*by, *baseline.keys]
    actual_counts = checkpoint(
        stability.bin_counts(actual, baseline, [*by, *dimensions])
    )
    overall_psi = stability.psi(
        actual_counts.groupBy(*alert_keys, "bin_no").agg(F.sum("n").alias("n")),
        baseline,
        by,
    )
    alerts = overall_psi.filter(F.col("psi") > stability.ALERT_PSI).select(
        *alert_keys, "psi", "binned"
    )
    alerts = checkpoint(join_groups(alerts, baseline.table, baseline.keys))
    num_alerts = alerts.count()
    alert_lookup = alerts.select(*alert_keys, "binned")

    samples = (
        join_lookup(
            stability.bin_counts(expected, baseline, dimensions),
            alert_lookup,
            baseline.keys,
            size=num_alerts,
        ),
        join_lookup(actual_counts, alert_lookup, alert_keys, size=num_alerts),
    )
    combined = union_all(
        df.withColumn("sample", F.lit(name)) for name, df in zip(_SAMPLES, samples)
    )
    bins = range(1, baseline.max_bins + 1)
    bin_count_exprs = (
        F.array(
            *(
                F.expr(f"sum(IF(sample = '{name}' AND bin_no = {k}, n, 0))")
                for k in bins
            )
        ).alias(name)
        for name in _SAMPLES
    )
    cells = checkpoint(
        combined.groupBy(*alert_keys, "binned", *dimensions).agg(*bin_count_exprs)
    )

    sums = [
        F.array(*(F.sum(F.col(name)[k - 1]) for k in bins)).alias(name)
        for name in _SAMPLES
    ]
    totals = cells.groupBy(*alert_keys).agg(F.struct(*sums).alias("whole"))
    totals = join_groups(
        totals,
        alerts.select(*alert_keys, "psi", F.size("expected").alias("bins")),
        alert_keys,
    )
    slices = join_groups(
        union_all(
            _iter_supported_slices(cells, alert_keys, dimensions, sums, min_support_pct)
        ),
        totals,
        alert_keys,
    )
    slice_counts = [F.col(name) for name in _SAMPLES]
    complement_counts = [
        F.zip_with(f"whole.{name}", name, lambda total, n: total - n)
        for name in _SAMPLES
    ]
    slice_metrics = slices.select(
        *alert_keys,
        *dimensions,
        "psi",
        *(_total(F.col(name)).alias(f"{name}_n") for name in _SAMPLES),
        _index(*slice_counts).alias("slice_psi"),
        _index(*complement_counts).alias("psi_without"),
    )
    sort_key = rounded_sort_key(F.col("psi_without"), _DECIMALS)
    rank = F.rank().over(
        Window.partitionBy(*alert_keys).orderBy(sort_key.asc_nulls_last())
    )
    return slice_metrics.withColumn("place", F.when(sort_key.isNotNull(), rank))


def _iter_supported_slices(
    cells: DataFrame,
    alert_keys: Sequence[str],
    dimensions: Sequence[str],
    sums: Sequence[Column],
    min_support_pct: float,
) -> Iterator[DataFrame]:
    """Yield the slices that meet the minimum support, with their bin counts, one level at a time.

    ``memberships`` maps each cell to its slices at the current level. Dimensions are fixed in order, so each slice
    is generated only once.
    """
    null_dims = {
        name: F.lit(None).cast(cells.schema[name].dataType) for name in dimensions
    }
    memberships = cells.withColumns(
        {"cell": F.struct(*dimensions), "last_fixed": F.lit(-1), **null_dims}
    )
    non_null_indices = F.array(
        *(
            F.when(F.col("cell")[name].isNotNull(), idx)
            for idx, name in enumerate(dimensions)
        )
    )
    fixed_dims = {
        name: F.when(F.col("last_fixed") == idx, F.col("cell")[name]).otherwise(
            F.col(name)
        )
        for idx, name in enumerate(dimensions)
    }
    for _ in dimensions:
        next_dim_idx = F.explode(
            F.filter(non_null_indices, lambda idx: idx > F.col("last_fixed"))
        )
        memberships = memberships.withColumn("last_fixed", next_dim_idx).withColumns(
            fixed_dims
        )
        slice_counts = memberships.groupBy(*alert_keys, "binned", *dimensions).agg(
            *sums
        )
        supported = checkpoint(
            slice_counts.filter(
                100 * _total(F.col("actual")) >= min_support_pct * F.col("binned")
            )
        )
        yield supported
        if not (num_slices := supported.count()):
            return
        join_keys = [*alert_keys, *dimensions]
        memberships = join_groups(
            memberships,
            broadcast_if_small(supported.select(join_keys), num_slices),
            join_keys,
            "left_semi",
        )


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _index(expected: Column, actual: Column) -> Column:
    """Compute the PSI between two arrays of bin counts, using the first ``bins`` elements."""

    def compute_term(expected_n: Column, actual_n: Column) -> Column:
        shares = stability.floored_share(
            actual_n, _total(actual)
        ), stability.floored_share(expected_n, _total(expected))
        return stability.psi_term(*shares)

    terms = F.slice(F.zip_with(expected, actual, compute_term), 1, F.col("bins"))
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
