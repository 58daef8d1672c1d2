"""Borrower segments: k-means clusters of the transformed inputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.features import SEED
from scorewarden.functions import sqltext as sql
from scorewarden.operators.frames import checkpoint, add_large_expression
from scorewarden.operators.k_means import k_means

# Maps each segment id to its cluster centre, with coordinates in input column order.
Centres = Mapping[int, Sequence[float]]

NUM_SEGMENTS = 11
KMEANS_RESTARTS = 10


def assign_segments(
    df: DataFrame, inputs: Sequence[str], centres: Centres
) -> DataFrame:
    """Add the nearest centre's ``segment_id`` and ``squared_distance``, breaking ties by lowest id."""

    def build_distance_expr(centre: Sequence[float]) -> str:
        pairs = zip(inputs, centre, strict=True)
        diffs = (f"({sql.quoted(name)} - {sql.double(value)})" for name, value in pairs)
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    ids = sorted(centres)
    nearest_idx = "int(array_position(_distances, array_min(_distances))) - 1"
    return (
        add_large_expression(
            df, "_distances", sql.array(build_distance_expr(centres[i]) for i in ids)
        )
        .withColumns(
            {
                "segment_id": F.expr(
                    f"{sql.array(f'{i}L' for i in ids)}[{nearest_idx}]"
                ),
                "squared_distance": F.array_min("_distances"),
            }
        )
        .drop("_distances")
    )


def encode_segments(
    df: DataFrame, inputs: Sequence[str], centres: Centres, woe: Mapping[int, float]
) -> DataFrame:
    """Run ``assign_segments`` on standardised inputs and add the segment's weight of evidence as ``woe``.

    Remaining nulls are filled with the neutral value 0. This also avoids a null check for every
    operand in the large expressions built on these columns.
    """
    imputed = df.withColumns(
        {x: F.expr(f"coalesce({sql.quoted(x)}, 0D)") for x in inputs}
    )
    cases = " ".join(
        f"WHEN {segment} THEN {sql.double(value)}" for segment, value in woe.items()
    )
    woe_expr = F.expr(f"CASE segment_id {cases} ELSE 0D END")
    return assign_segments(imputed, inputs, centres).withColumn("woe", woe_expr)


def fit_centres(
    df: DataFrame,
    inputs: Sequence[str],
    key: str,
    num_segments: int = NUM_SEGMENTS,
    starts: int = KMEANS_RESTARTS,
    seed: int = SEED,
) -> Centres:
    """Return the centres of the best seeded k-means run, indexed from 0 and independent of order and partitioning."""
    return dict(
        enumerate(k_means(df, inputs, key, num_segments, starts, seed).tolist())
    )


def refit_centres(
    df: DataFrame, inputs: Sequence[str], centres: Centres, max_iterations: int
) -> tuple[Centres, dict[int, int]]:
    """Warm-start k-means from the given centres so that segment ids stay stable.

    Returns the updated centres and each segment's size in the last iteration. The centre of an
    empty cluster is left unchanged.
    """
    columns = [sql.quoted(name) for name in inputs]
    points = checkpoint(df.select(*columns))
    centre_expr = F.expr(sql.array(f"avg({column})" for column in columns))
    sizes: dict[int, int] = {}
    for _ in range(max_iterations):
        clusters = assign_segments(points, inputs, centres).groupBy("segment_id")
        cluster_stats = clusters.agg(
            F.count("*").alias("n"), centre_expr.alias("centre")
        ).collect()
        sizes = {row.segment_id: row.n for row in cluster_stats}
        new_centres = {
            **centres,
            **{row.segment_id: row.centre for row in cluster_stats},
        }
        if new_centres == centres:
            break
        centres = new_centres
    return centres, {segment: sizes.get(segment, 0) for segment in centres}
