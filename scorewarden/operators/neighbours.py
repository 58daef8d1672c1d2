"""Exact nearest-neighbour search for every row, without an all-pairs comparison.

1. Rows with identical inputs are deduplicated into one *site*, so many duplicates cost no more than one row.
2. A k-d tree built from a sample partitions the sites into regions of roughly equal size.
3. A local search finds each site's nearest neighbour in its own region. That distance bounds the search radius.
4. Each site is then queried against only the regions whose bounding boxes are within that radius.

The sample affects only the partitioning, never the result. A task holds one region's sites (``hosts``) and one
batch of its query points (``visitors``), regardless of how many queries the region receives in total.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import rounded_sort_key
from scorewarden.kernels.arrays import as_matrix
from scorewarden.kernels.boxes import DECIMALS, BoxTree, find_nearest_neighbours
from scorewarden.operators.frames import checkpoint, join_lookup

# Approximate maximum sites per region. Above 8 billion sites, the region count is capped and regions grow.
REGION_SITES = 250_000
MAX_REGIONS = 32_768

# Regions with more query points than this process them in multiple batches.
SHIFT_VISITORS = 250_000

_SAMPLES_PER_REGION = 32


def nearest_neighbours(
    rows: DataFrame, inputs: Sequence[str], key: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the unique ``key``, ``extra_cols``, a ``neighbour`` struct of the same, and the Euclidean ``distance``.

    The ``inputs`` must be finite. Distances are compared at ``DECIMALS`` decimals, and ties go to the lowest key.
    If there is only one row, its neighbour and distance are NULL.
    """
    point = F.expr(sql.array(f"{sql.quoted(name)} + 0D" for name in inputs))
    points = checkpoint(
        rows.select(F.struct(key, *extra_cols).alias("own"), point.alias("point"))
    )
    row_num = F.row_number().over(Window.partitionBy("point").orderBy("own"))
    lowest_two = points.withColumn("turn", row_num).filter("turn <= 2").groupBy("point")
    sites = checkpoint(
        lowest_two.agg(
            F.expr("min(own) AS first"),
            F.expr("max(own) FILTER (WHERE turn = 2) AS second"),
        )
    )

    size = sites.count()
    nearest = _find_nearest_sites(sites.drop("second"), size) if size > 1 else None
    unmatched_sites = sites.withColumn(
        "best", F.when(F.lit(False), _candidate_struct(F.col("first"), F.lit(0.0)))
    )
    joined = join_lookup(
        points,
        unmatched_sites if nearest is None else sites.join(nearest, "first"),
        ["point"],
    )
    duplicate = F.when(
        F.col("own")[key] == F.col("first")[key], F.col("second")
    ).otherwise(F.col("first"))
    best = F.least(
        "best", F.when(duplicate.isNotNull(), _candidate_struct(duplicate, F.lit(0.0)))
    )
    return joined.select(
        "own.*",
        best["neighbour"].alias("neighbour"),
        best["distance"].alias("distance"),
    )


def _find_nearest_sites(sites: DataFrame, size: int) -> DataFrame:
    """Return the nearest other site (``best``) for each site, keyed by its ``first`` row."""
    tree = _build_tree_from_sample(sites, size)

    @F.arrow_udf("bigint")
    def assign_region(points: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(as_matrix(points)))

    sites = checkpoint(sites.withColumn("region", assign_region("point")))
    schema = sites.select(
        "first",
        "point",
        F.col("first").alias("neighbour"),
        F.lit(0.0).alias("distance"),
    ).schema

    def search_region(visitors: pa.Table, hosts: pa.Table) -> pa.Table:
        hosts = hosts.take(np.argsort(hosts["first"].combine_chunks().field(0)))
        nearest = np.zeros(0, np.int64)
        distance = np.zeros(0)
        if len(visitors):
            bounds = visitors["distance"].to_numpy()
            nearest, distance = find_nearest_neighbours(
                as_matrix(visitors["point"]), bounds, as_matrix(hosts["point"])
            )
        return pa.table(
            [
                visitors["first"],
                visitors["point"],
                hosts["first"].take(nearest),
                distance,
            ],
            schema.names,
        )

    sites_by_region = sites.withColumn("distance", F.lit(np.inf)).groupBy("region")
    local_matches = checkpoint(
        sites_by_region.applyInArrow(lambda group: search_region(group, group), schema)
    )
    candidate_regions = _build_candidate_region_finder(tree, sites)("point", "distance")
    queries = checkpoint(
        local_matches.drop("neighbour").withColumn("visited", candidate_regions)
    )
    visitors, hosts = _in_shifts(
        queries.withColumn("visited", F.explode("visited")), sites
    )
    cogrouped = visitors.groupBy("visited", "shift").cogroup(
        hosts.groupBy("region", "shift")
    )
    matches = local_matches.union(cogrouped.applyInArrow(search_region, schema))
    return matches.groupBy("first").agg(
        F.min(_candidate_struct(F.col("neighbour"), F.col("distance"))).alias("best")
    )


def _in_shifts(visitors: DataFrame, hosts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt each region's query points with a batch ID (``shift``) and replicate its sites for every batch."""
    batch_counts = visitors.groupBy("visited").agg(
        F.ceil(F.count("*") / SHIFT_VISITORS).alias("shifts")
    )
    batch_counts = F.broadcast(checkpoint(batch_counts))
    visitors = visitors.join(batch_counts, "visited").withColumn(
        "shift", F.pmod(F.xxhash64("first"), "shifts")
    )
    region_batches = batch_counts.selectExpr(
        "visited AS region", "explode(sequence(0, shifts - 1)) AS shift"
    )
    return visitors.drop("shifts"), hosts.join(F.broadcast(region_batches), "region")


def _build_tree_from_sample(sites: DataFrame, size: int) -> BoxTree:
    """Build a k-d tree with at least one region per core, if there are enough sites."""
    n_regions = min(
        max(
            size // REGION_SITES + 1, sites.sparkSession.sparkContext.defaultParallelism
        ),
        MAX_REGIONS,
    )
    n_samples = n_regions * _SAMPLES_PER_REGION
    sample = (
        sites.filter(F.pmod(F.xxhash64("point"), F.lit(size)) < n_samples)
        .select("point")
        .limit(2 * n_samples)
    )
    return BoxTree.grow(as_matrix(sample.toArrow()["point"]), _SAMPLES_PER_REGION)


def _build_candidate_region_finder(
    cuts: BoxTree, sites: DataFrame
) -> Callable[..., Column]:
    """Build a UDF that lists the other regions that may contain a site within a given distance of a point."""
    coords = [F.col("point")[axis] for axis in range(cuts.low.shape[1])]
    boxes = (
        sites.groupBy("region")
        .agg(*(F.array(*map(agg_fn, coords)) for agg_fn in (F.min, F.max)))
        .toArrow()
    )
    tree = cuts.around(boxes[0].to_numpy(), as_matrix(boxes[1]), as_matrix(boxes[2]))

    @F.arrow_udf("array<bigint>")
    def find_candidate_regions(points: pa.Array, distance: pa.Array) -> pa.Array:
        point_idx, regions = tree.other_leaves_within(
            as_matrix(points), distance.to_numpy()
        )
        order = np.argsort(point_idx)
        return pa.ListArray.from_arrays(
            np.searchsorted(point_idx[order], np.arange(len(points) + 1)),
            regions[order],
        )

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF inside a filter.
    return find_candidate_regions.asNondeterministic()


def _candidate_struct(neighbour: Column, distance: Column) -> Column:
    """Build a struct that orders candidates by rounded distance, then by neighbour key."""
    sort_key = rounded_sort_key(distance, DECIMALS)
    return F.struct(
        sort_key.alias("rank"), neighbour.alias("neighbour"), distance.alias("distance")
    )
