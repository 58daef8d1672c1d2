"""The interpretable baseline: a class-balanced logistic regression with an L2 penalty.

On standardised inputs it minimises ``C * sum(weight * log-loss) + |coefficients|^2 / 2``, where the
intercept is not penalised.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.models.steps import StandardizingAssembler
from scorewarden.operators.frames import (
    broadcast_if_small,
    checkpoint,
    join_lookup,
    iterate_until_converged,
)
from scorewarden.operators.scaling import fit_scales
from scorewarden.operators.terms import term_name
from scorewarden.operators.weights import add_balanced_weights

C = 0.1
MAX_ITERATIONS = 1000

# A group has converged when a Newton step would lower its objective by less than this fraction.
_RELATIVE_TOLERANCE = 1e-11


def fit_baseline(train_df: DataFrame, inputs: Sequence[str]) -> PipelineModel:
    """Fit the scaler and logistic regression. The inputs must have no missing values."""
    scaler = StandardizingAssembler(scales=fit_scales(train_df, inputs))
    # MLlib averages the loss over the total weight, which for balanced weights is the row count.
    regression = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        family="binomial",
        regParam=1 / (C * train_df.count()),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    weighted = scaler.transform(add_balanced_weights(train_df)).select(
        "features", LABEL, "weight"
    )
    return PipelineModel([scaler, regression.fit(weighted)])


def get_baseline_coefficients(
    model: PipelineModel,
) -> list[tuple[str, float, float, float, float]]:
    """Return (term, input mean, input scale, coefficient, final objective) tuples for a freshly fitted baseline."""
    scaler, regression = model.stages[-2:]
    objective = regression.summary.objectiveHistory[-1] / regression.getRegParam()
    scales = {**scaler.getOrDefault(scaler.scales), "intercept": (0.0, 1.0)}
    coefficients = [*regression.coefficients.toArray().tolist(), regression.intercept]
    return [
        (term, *scales[term], value, objective)
        for term, value in zip(scales, coefficients)
    ]


def fit_baselines_by_group(
    df: DataFrame, inputs: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fit one baseline per group that has both classes, sharing each pass over the data across groups.

    Each pass computes partial sums of the loss, gradient and Hessian per group and then merges them, so
    no task has to hold an entire group. A Newton step follows, with step halving until the objective
    improves. Returns one row per group and ``term``, with ``n``, ``coefficient`` and ``objective``.
    """
    terms = ["intercept", *inputs]
    group_stats = checkpoint(_compute_group_stats(df, inputs, by))
    design = checkpoint(
        join_lookup(df, group_stats, by, size=group_stats.count()).selectExpr(
            "group_no",
            LABEL,
            f"{sql.double(C)} * n / (2 * IF({LABEL} = 1, defaulters, n - defaulters)) AS weight",
            "1D AS x0",
            *(
                f"({sql.quoted(x)} - means[{i}]) / scales[{i}] x{i + 1}"
                for i, x in enumerate(inputs)
            ),
        )
    )
    zeros = f"array_repeat(0D, {len(terms)})"
    initial_state = group_stats.selectExpr(
        "group_no", zeros, zeros, "double('inf')", "double('inf')", "false"
    )
    initial_state = initial_state.toDF(
        "group_no", "coefficients", "trial", "objective", "gain", "done"
    )
    fitted = iterate_until_converged(
        initial_state,
        partial(_run_newton_iteration, design, len(terms)),
        MAX_ITERATIONS,
    )
    return (
        fitted.join(group_stats, "group_no")
        .select("*", F.posexplode("coefficients").alias("i", "coefficient"))
        .select(
            *by,
            term_name(terms, "i + 1").alias("term"),
            "n",
            "coefficient",
            "objective",
        )
    )


def _compute_group_stats(
    df: DataFrame, inputs: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return an ID, class counts and input scaling parameters for each group that has both classes."""
    columns = [sql.quoted(name) for name in inputs]
    scales = (f"IF(min({x}) = max({x}), 1D, stddev_pop({x}))" for x in columns)
    group_stats = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("defaulters"),
        F.expr(sql.array(f"avg({x})" for x in columns)).alias("means"),
        F.expr(sql.array(scales)).alias("scales"),
    )
    valid_groups = group_stats.where("defaulters > 0 AND defaulters < n")
    return valid_groups.withColumn("group_no", F.monotonically_increasing_id())


def _run_newton_iteration(
    design: DataFrame, size: int, active: DataFrame, n_active: int
) -> DataFrame:
    """Evaluate each group's ``trial`` coefficients, then accept them and take a Newton step, or backtrack."""
    columns = [f"x{i}" for i in range(size)]
    penalty = np.diag([0.0] + [1.0] * (size - 1))

    # Nested functions are pickled by value, so this package need not be installed on the executors.
    def compute_partial_sums(pdf: pd.DataFrame) -> np.ndarray:
        x = pdf[columns].to_numpy()
        margin = pdf["margin"].to_numpy()
        label = pdf[LABEL].to_numpy()
        weight = pdf["weight"].to_numpy()
        softplus = np.logaddexp(0, margin)
        p = np.exp(margin - softplus)
        loss = weight @ (softplus - label * margin)
        gradient = (weight * (p - label)) @ x
        return np.concatenate(
            [[loss], gradient, ((x.T * weight * p * (1 - p)) @ x).ravel()]
        )

    def update_state(group: Any) -> tuple:
        objective = group.sums[0] + group.trial @ penalty @ group.trial / 2
        if objective <= group.objective:
            gradient = group.sums[1 : size + 1] + penalty @ group.trial
            step = np.linalg.solve(
                group.sums[size + 1 :].reshape(size, size) + penalty, gradient
            )
            best = group.trial
            trial = group.trial - step
            gain = gradient @ step / 2
        else:
            best = group.coefficients
            objective = group.objective
            trial = (best + group.trial) / 2
            gain = group.gain / 2
        return (
            group.group_no,
            best,
            trial,
            objective,
            gain,
            gain < _RELATIVE_TOLERANCE * objective,
        )

    def sum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [
                    (group_no, compute_partial_sums(pdf))
                    for group_no, pdf in batch.groupby("group_no")
                ]
            )

    def update_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(update_state, batch.itertuples()))

    margin_expr = " + ".join(
        f"{column} * trial[{i}]" for i, column in enumerate(columns)
    )
    return (
        join_lookup(design, active, ["group_no"], size=n_active)
        .selectExpr(*design.columns, f"{margin_expr} AS margin")
        .mapInPandas(sum_batches, "group_no bigint, sums array<double>")
        .groupBy("group_no")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        .join(broadcast_if_small(active, n_active), "group_no")
        .mapInPandas(update_batches, active.schema.toNullable())
    )
