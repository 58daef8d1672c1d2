"""One-at-a-time sensitivity analysis of scores, using fixed-percentage perturbations and percentile sweeps."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import rounded_sort_key, round_half_even
from scorewarden.operators.frames import (
    checkpoint,
    unpivot_features,
    create_parameter_table,
    add_rank,
)
from scorewarden.operators.quantiles import compute_order_statistics
from scorewarden.operators.running import add_running_totals
from scorewarden.operators.terms import term_name
from scorewarden.session import run_concurrently

# A model that adds a ``score`` column to a DataFrame of cleaned inputs and changes nothing else.
Scorer = Callable[[DataFrame], DataFrame]

CHANGE_PCT = 10
SWEEP_PERCENTILES = (10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99)

# A difference in log-odds within this tolerance is treated as no change.
_EPSILON = 1e-9


def score_perturbations(
    scored: DataFrame,
    scorer: Scorer,
    inputs: Sequence[str],
    keep_cols: Sequence[str] = (),
    change_pct: int = CHANGE_PCT,
) -> DataFrame:
    """Return ``original``, ``score`` and ``delta`` per row and scenario (one-based ``input_no``, ``change_pct``).

    ``scored`` holds the inputs and their unperturbed ``score``. All scenarios are scored in one pass,
    and caps are not reapplied. Scaling has no effect on an input of 0, which covers most delinquency
    counts and flags, so those scenarios are not rescored.
    """
    scenarios = (
        scored.withColumnRenamed("score", "original")
        .select(
            "*",
            F.posexplode(F.array(*map(sql.quoted, inputs))).alias("input_no", "value"),
        )
        .withColumn("input_no", F.col("input_no") + 1)
        .withColumn("change_pct", F.explode(F.lit([change_pct, -change_pct])))
    )
    perturbed_inputs = {
        name: F.expr(
            f"{sql.quoted(name)} * IF(input_no = {input_no}, (100 + change_pct) / 100, 1D)"
        )
        for input_no, name in enumerate(inputs, start=1)
    }
    rescored = scorer(scenarios.filter("value <> 0").withColumns(perturbed_inputs))
    unchanged = scenarios.filter("value = 0").withColumn("score", F.col("original"))
    return (
        rescored.withColumn("delta", F.expr("score - original"))
        .unionByName(unchanged.withColumn("delta", F.lit(0.0)))
        .select(*keep_cols, "input_no", "change_pct", "original", "score", "delta")
    )


def compute_perturbation_deltas(
    df: DataFrame, scorer: Scorer, inputs: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the signed ``mean_delta`` of the score per group, ``feature`` and ``change_pct``."""
    return (
        score_perturbations(
            _score_and_checkpoint(df, scorer, inputs, by), scorer, inputs, by
        )
        .groupBy(*by, "input_no", "change_pct")
        .agg(F.avg("delta").alias("mean_delta"))
        .select(
            *by,
            term_name(inputs, "input_no").alias("feature"),
            "change_pct",
            "mean_delta",
        )
    )


def sensitivity_rank(df: DataFrame, scorer: Scorer, inputs: Sequence[str]) -> DataFrame:
    """Rank the inputs by the average magnitude of their two deltas from ``compute_perturbation_deltas``.

    Signed deltas are averaged first, so an input that raises some scores and lowers others ranks low.
    """
    deltas = compute_perturbation_deltas(df, scorer, inputs)
    pivoted = deltas.groupBy("feature").agg(
        round_half_even(_max_for_direction("mean_delta", "> 0"), 5).alias("delta_up"),
        round_half_even(_max_for_direction("mean_delta", "< 0"), 5).alias("delta_down"),
    )
    sensitivities = pivoted.withColumn(
        "avg_abs_delta", F.expr("(abs(delta_up) + abs(delta_down)) / 2")
    )
    return _rank_features(sensitivities, "avg_abs_delta", inputs)


def compute_auc_sensitivity(
    df: DataFrame, scorer: Scorer, inputs: Sequence[str]
) -> DataFrame:
    """Rank the inputs by the mean absolute change from the baseline AUC across their two scenarios."""
    scored = _score_and_checkpoint(df, scorer, inputs, [LABEL])
    base_auc, shifts = _compute_auc_shifts(
        scored,
        score_perturbations(scored, scorer, inputs, [LABEL]).filter("delta <> 0"),
    )

    def get_auc(input_no: int, change_pct: int) -> float | None:
        return (
            None
            if base_auc is None
            else base_auc + shifts.get((input_no, change_pct), 0.0)
        )

    rows = [
        (name, base_auc, get_auc(i, CHANGE_PCT), get_auc(i, -CHANGE_PCT))
        for i, name in enumerate(inputs, 1)
    ]
    aucs = create_parameter_table(
        df.sparkSession,
        rows,
        "feature string, base_auc double, auc_up double, auc_down double",
    )
    avg_abs_change = F.expr("(abs(auc_up - base_auc) + abs(auc_down - base_auc)) / 2")
    return _rank_features(
        aucs.withColumn("avg_abs_change", avg_abs_change), "avg_abs_change", inputs
    )


def check_monotonicity(
    df: DataFrame,
    model: Callable[[DataFrame], DataFrame],
    expected_signs: Mapping[str, int],
    key: str,
) -> DataFrame:
    """Sweep one feature at a time over its distinct ``SWEEP_PERCENTILES`` values and compare adjacent grid points.

    ``model`` adds ``log_odds``, ``tree_score`` and ``segment_id``. Per ``feature`` and ``grid_no``, the
    result counts rows that violate monotonicity (``wrong_way``), change segment (``segment_changes``), or
    do both. The data is shuffled once, by ``key``, before it is exploded over the grid.
    """
    features = list(expected_signs)
    rank_expr = (
        f"(n * {sql.array(map(str, SWEEP_PERCENTILES))}[target] + 99) DIV 100 - 1"
    )
    order_stats = compute_order_statistics(
        unpivot_features(df, features), ["feature"], len(SWEEP_PERCENTILES), rank_expr
    )
    points = (
        f"({sql.string(feature)}, {grid_no}, {sql.double(value)}, {expected_signs[feature]})"
        for feature, values in order_stats.select("feature", "picks.value").collect()
        for grid_no, value in enumerate(sorted(set(values)), start=1)
    )
    grid = F.expr(sql.array(points)).cast(
        "array<struct<feature string, grid_no int, grid_value double, sign int>>"
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = df.repartition(num_partitions, key).select("*", F.inline(grid))
    values = {
        x: F.expr(f"IF(feature = {sql.string(x)}, grid_value, {sql.quoted(x)})")
        for x in features
    }

    sweep_window = Window.partitionBy(key, "feature").orderBy("grid_no")
    is_violation = (
        F.col("sign") * (F.col("log_odds") - F.lag("log_odds").over(sweep_window))
        < -_EPSILON
    )
    segment_changed = F.col("segment_id") != F.lag("segment_id").over(sweep_window)
    flags = {
        "wrong_way": is_violation,
        "segment_changes": segment_changed,
        "wrong_way_changed": is_violation & segment_changed,
    }
    return (
        model(exploded.withColumns(values))
        .withColumns(flags)
        .groupBy("feature", "grid_no", "grid_value")
        .agg(
            F.avg("tree_score").alias("mean_score"),
            *(F.sum(F.col(x).cast("long")).alias(x) for x in flags),
        )
    )


def _compute_auc_shifts(
    scored: DataFrame, perturbed: DataFrame
) -> tuple[float | None, dict[tuple[int, int], float]]:
    """Return the baseline AUC of ``scored`` and the AUC change caused by each scenario's ``perturbed`` rows.

    Each perturbed row decrements the count at its original score and increments the count at its new score.
    The number of concordant pairs is linear in each class's counts, so its change can be computed
    incrementally from these deltas and a single set of baseline counts.
    """
    scenario_cols = ["input_no", "change_pct"]
    class_cols = ["bad", "good"]
    sums = [F.sum(name).alias(name) for name in class_cols]
    deltas = perturbed.selectExpr(
        *scenario_cols, LABEL, "stack(2, original, -1, score, 1) AS (threshold, rows)"
    )
    deltas = deltas.selectExpr(
        *scenario_cols,
        "threshold",
        f"rows * {LABEL} AS bad",
        f"rows * (1 - {LABEL}) AS good",
    )
    deltas = checkpoint(deltas.groupBy(*scenario_cols, "threshold").agg(*sums))
    counts = deltas.selectExpr("threshold", "0 AS bad", "0 AS good")
    counts = (
        counts.union(scored.selectExpr("score", LABEL, f"1 - {LABEL}"))
        .groupBy("threshold")
        .agg(*sums)
    )
    baseline, deltas = run_concurrently(
        scored.sparkSession,
        lambda: checkpoint(add_running_totals(counts, [], "threshold", class_cols)),
        lambda: add_running_totals(deltas, scenario_cols, "threshold", class_cols),
    )
    bad_above = "(bad_so_far - bad / 2)"
    num_pairs = "double(bad_total) * good_total"
    (base_auc,) = baseline.agg(
        F.expr(f"try_divide(sum(good * {bad_above}), max({num_pairs}))")
    ).first()
    threshold_stats = baseline.selectExpr(
        "threshold",
        f"{bad_above} AS above",
        "good_total - good_so_far + good / 2 AS below",
        f"{num_pairs} AS pairs",
    )
    shift_expr = F.expr(
        f"try_divide(sum(good * (above + {bad_above}) + bad * below), max(pairs))"
    )
    shifts = (
        deltas.join(threshold_stats, "threshold")
        .groupBy(*scenario_cols)
        .agg(shift_expr)
    )
    return base_auc, {
        (input_no, change_pct): value
        for input_no, change_pct, value in shifts.collect()
    }


def _score_and_checkpoint(
    df: DataFrame, scorer: Scorer, inputs: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    return checkpoint(scorer(df.select(*keep_cols, *map(sql.quoted, inputs))))


def _max_for_direction(column: str, direction: str) -> Column:
    return F.expr(f"max({column}) FILTER (WHERE change_pct {direction})")


def _rank_features(df: DataFrame, metric_col: str, inputs: Sequence[str]) -> DataFrame:
    position = F.array_position(F.lit(list(inputs)), F.col("feature"))
    return add_rank(
        df, rounded_sort_key(F.col(metric_col), 12).desc_nulls_last(), position
    )
