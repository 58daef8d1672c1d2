"""Standardisation and the Yeo-Johnson power transform (Yeo and Johnson, 2000).

With ``u = sign(x) * ln(1 + |x|)`` the transform is ``(exp(a * u) - 1) / a``, where the rate ``a``
is the power for ``x >= 0`` and the power minus 2 otherwise. At rate 0 it reduces to ``u``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions import sqltext as sql
from scorewarden.operators.frames import unpivot_features
from scorewarden.operators.profile import compute_moments

MAX_POWER = 100.0
_POWER_TOLERANCE = 1e-8

# Cells are buckets of width 1/1024 in u, so values up to a billion need about 21,000 per feature.
_CELLS_PER_UNIT = 1024

# Below this rate, the faster ``pow(...) - 1`` form loses too much precision to cancellation.
_SMALL_RATE = 0.01

# Beyond exp(300), the square of a transformed value comes close to overflowing a double.
_MAX_EXPONENT = 300.0

# A standard deviation below this fraction of the mean is treated as floating-point noise.
_MIN_RELATIVE_SPREAD = 1e-12


class ScalerParams(NamedTuple):
    """Parameters for standardising ``x`` to ``(x - mean) / scale``."""

    mean: float
    scale: float


class YeoJohnsonParams(NamedTuple):
    """A Yeo-Johnson power, with the mean and scale that standardise its output."""

    power: float
    mean: float
    scale: float


class PowerFit(NamedTuple):
    """The maximum-likelihood power, and a ``transform`` whose power is clipped to avoid overflow."""

    power: float
    log_likelihood: float | None
    transform: YeoJohnsonParams


def fit_scales(df: DataFrame, features: Sequence[str]) -> dict[str, ScalerParams]:
    """Compute each feature's mean and population standard deviation. Constant features get a scale of 1."""
    fitted = {
        row.feature: ScalerParams(row.mean or 0.0, row.population_std or 1.0)
        for row in compute_moments(
            unpivot_features(df, features), ["feature"]
        ).collect()
    }
    return {name: fitted.get(name, ScalerParams(0.0, 1.0)) for name in features}


def standardize(df: DataFrame, feature_params: Mapping[str, ScalerParams]) -> DataFrame:
    """Replace each feature with its standardised value."""
    return df.withColumns(
        {
            name: F.expr(_standardize_expr(sql.quoted(name), *params))
            for name, params in feature_params.items()
        }
    )


def yeo_johnson_transform(
    df: DataFrame, feature_params: Mapping[str, YeoJohnsonParams]
) -> DataFrame:
    """Replace each feature with its standardised Yeo-Johnson transform."""

    def build_branch_expr(magnitude: str, rate: float) -> str:
        if rate == 0:
            return f"log1p({magnitude})"
        if abs(rate) < _SMALL_RATE:
            return f"expm1({sql.double(rate)} * log1p({magnitude})) * {sql.double(1 / rate)}"
        return (
            f"(pow(1 + {magnitude}, {sql.double(rate)}) - 1) * {sql.double(1 / rate)}"
        )

    def build_transform_expr(x: str, params: YeoJohnsonParams) -> str:
        positive = build_branch_expr(x, params.power)
        negative = build_branch_expr(f"-{x}", 2 - params.power)
        return _standardize_expr(
            f"IF({x} >= 0, {positive}, -{negative})", params.mean, params.scale
        )

    return df.withColumns(
        {
            name: F.expr(build_transform_expr(sql.quoted(name), params))
            for name, params in feature_params.items()
        }
    )


def fit_yeo_johnson(
    df: DataFrame, features: Sequence[str], digits: int = 17
) -> dict[str, PowerFit]:
    """Fit the maximum-likelihood power of each feature in a single pass over the data.

    Spark aggregates each narrow bucket of ``u`` to its count and first three moments. Each bucket is
    then approximated by two weighted points with the same moments, which preserves the likelihood of
    any power up to 5 to about 12 digits. The number of buckets depends on the value range rather than
    the row count, so candidate powers can be evaluated without another pass.

    Beyond about six significant digits, the optimum depends on summation order. Reduce ``digits`` to round the
    ``transform``'s power so that it is reproducible under any partitioning.
    """
    log_values = unpivot_features(df, features).where("value IS NOT NULL")
    log_values = log_values.withColumn(
        "value", F.expr("signum(value) * log1p(abs(value))")
    )
    log_values = log_values.withColumn(
        "cell", F.floor(F.col("value") * _CELLS_PER_UNIT)
    )
    moments = compute_moments(log_values, ["feature", "cell"])
    moments = moments.select(
        "feature", "cell", "n", "mean", "population_std", "skewness"
    )
    summary = moments.toArrow().to_pandas().sort_values("cell")
    fitted = {
        name: _find_best_power(*_compute_quadrature_points(group), digits)
        for name, group in summary.groupby("feature")
    }
    return {
        name: fitted.get(name, PowerFit(1.0, None, YeoJohnsonParams(1.0, 0.0, 1.0)))
        for name in features
    }


def _standardize_expr(value: str, mean: float, scale: float) -> str:
    """Build the scaling SQL. Multiplying by the reciprocal generates far less code than a checked division."""
    return f"({value} - {sql.double(mean)}) * {sql.double(1 / scale)}"


def _compute_quadrature_points(moments: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's two-point Gaussian quadrature nodes in ``u``, with weights summing to its row count."""
    half_skew = moments["skewness"].fillna(0.0).to_numpy(float) / 2
    offsets = np.array([[-1.0], [1.0]]) * np.hypot(1, half_skew)
    u = moments["mean"].to_numpy() + moments["population_std"].to_numpy() * (
        half_skew + offsets
    )
    weights = moments["n"].to_numpy() * (1 - half_skew / offsets) / 2
    return u.ravel(), weights.ravel()


def _find_best_power(u: np.ndarray, weights: np.ndarray, digits: int) -> PowerFit:
    """Maximise the log-likelihood by iterative grid refinement, which relies on it being concave in the power."""
    if u.min() == u.max():
        return PowerFit(1.0, None, _fit_output_scaling(u, weights, 1.0))
    low, high = -MAX_POWER, MAX_POWER
    while high - low > _POWER_TOLERANCE:
        grid = np.linspace(low, high, 7)
        likelihoods = [_log_likelihood(u, weights, power) for power in grid]
        best_idx = int(np.nanargmax(likelihoods))
        low = grid[max(best_idx - 1, 0)]
        high = grid[min(best_idx + 1, len(grid) - 1)]
    power = float(grid[best_idx])
    return PowerFit(
        power,
        likelihoods[best_idx],
        _fit_output_scaling(u, weights, float(f"{power:.{digits}g}")),
    )


def _fit_output_scaling(
    u: np.ndarray, weights: np.ndarray, power: float
) -> YeoJohnsonParams:
    min_power = 2 + _MAX_EXPONENT / min(u.min(), -1)
    max_power = _MAX_EXPONENT / max(u.max(), 1)
    power = float(np.clip(power, min_power, max_power))
    mean, variance = _mean_and_variance(_yeo_johnson_from_log(u, power), weights)
    has_variance = variance**0.5 > _MIN_RELATIVE_SPREAD * abs(mean)
    return YeoJohnsonParams(power, mean, variance**0.5 if has_variance else 1.0)


def _log_likelihood(u: np.ndarray, weights: np.ndarray, power: float) -> float:
    with np.errstate(over="ignore", invalid="ignore"):
        if u.min() < 0 < u.max():
            log_variance = np.log(
                _mean_and_variance(_yeo_johnson_from_log(u, power), weights)[1]
            )
        else:
            # Factoring out the largest exponential avoids overflow, and also the cancellation
            # that turns the variance into 0 when all values approach the transform's asymptote.
            rate = power if u.max() > 0 else power - 2
            shift = u[np.argmax(rate * u)]
            scaled = _scaled_expm1(u - shift, rate)
            log_variance = 2 * rate * shift + np.log(
                _mean_and_variance(scaled, weights)[1]
            )
    return float((power - 1) * (weights * u).sum() - weights.sum() / 2 * log_variance)


def _yeo_johnson_from_log(u: np.ndarray, power: float) -> np.ndarray:
    return _scaled_expm1(np.maximum(u, 0), power) + _scaled_expm1(
        np.minimum(u, 0), power - 2
    )


def _scaled_expm1(u: np.ndarray, rate: float) -> np.ndarray:
    return u if rate == 0 else np.expm1(rate * u) / rate


def _mean_and_variance(values: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    mean = np.average(values, weights=weights)
    return float(mean), float(np.average((values - mean) ** 2, weights=weights))
