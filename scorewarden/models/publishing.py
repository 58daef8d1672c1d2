"""Convert saved champion and baseline models into the three release tables."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from scorewarden.features import Caps
from scorewarden.operators.cleaning import FillValues
from scorewarden.operators.frames import create_parameter_table
from scorewarden.sources.tables import SCHEMAS


def build_release_tables(
    spark: SparkSession,
    champion: PipelineModel,
    trees: DataFrame,
    baseline: PipelineModel,
    caps: Caps,
    fill_values: FillValues,
) -> dict[str, DataFrame]:
    """Build ``feature_specs``, ``segment_centres`` and ``boosted_trees``, using the champion's input order."""
    encoder = champion.stages[-3]
    power_params, centres, woe = map(
        encoder.getOrDefault, (encoder.powers, encoder.centres, encoder.woe)
    )
    linear_params = _compute_weights_and_pivots(baseline, list(power_params))
    rows_by_table = {
        "feature_specs": [
            (
                name,
                feature_no,
                *caps[name],
                fill_values[name],
                *power_params[name],
                *linear_params[name],
            )
            for feature_no, name in enumerate(power_params, start=1)
        ],
        "segment_centres": [
            (segment_id, *segment)
            for segment_id, segment in enumerate(zip(centres, woe))
        ],
    }
    tables = {
        name: create_parameter_table(spark, rows, SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }
    return {**tables, "boosted_trees": trees}


def _compute_weights_and_pivots(
    baseline: PipelineModel, inputs: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Reparameterise the log-odds as a sum of ``weight * (x - pivot)`` terms with no intercept.

    The pivots absorb the intercept: they are the point nearest to the means at which the log-odds are 0.
    """
    scaler, regression = baseline.stages[-2:]
    scales = scaler.getOrDefault(scaler.scales)
    (means, stddevs), coefs = (
        np.array(list(scales.values())).T,
        regression.coefficients.toArray(),
    )
    shift = regression.intercept / (coefs @ coefs) if coefs.any() else 0.0
    linear_params = dict(
        zip(
            scales,
            zip((coefs / stddevs).tolist(), (means - shift * coefs * stddevs).tolist()),
        )
    )
    return {name: linear_params[name] for name in inputs}
