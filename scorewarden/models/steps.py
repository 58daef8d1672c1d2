"""Custom fitted pipeline stages that can be saved and loaded like MLlib's built-in stages."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.features import Cap
from scorewarden.functions import sqltext as sql
from scorewarden.operators.cleaning import (
    cap_outliers,
    impute_missing,
    add_missing_indicators,
)
from scorewarden.operators.frames import add_derived_columns
from scorewarden.operators.quantile_bins import bin_numbers
from scorewarden.operators.scaling import (
    YeoJohnsonParams,
    ScalerParams,
    standardize,
    yeo_johnson_transform,
)
from scorewarden.operators.segments import encode_segments
from scorewarden.operators.terms import pack_term_factors


def score(rows: DataFrame, model: PipelineModel, name: str = "score") -> DataFrame:
    """Add the model's probability of default, leaving all other columns unchanged."""
    return add_derived_columns(
        rows, model.transform, **{name: vector_to_array(F.col("probability"))[1]}
    )


def score_models(rows: DataFrame, models: Mapping[str, PipelineModel]) -> DataFrame:
    """Add ``<name>_score`` for each model, in one pass and without a join."""
    for name, model in models.items():
        rows = score(rows, model, f"{name}_score")
    return rows


def unpivot_scores(rows: DataFrame, model_names: Iterable[str]) -> DataFrame:
    """Unpivot the ``<name>_score`` columns into a scored table with the name as ``model_id``."""
    columns = {f"{name}_score": name for name in model_names}
    scores = [F.col(column).alias(name) for column, name in columns.items()]
    return rows.unpivot(rows.drop(*columns).columns, scores, "model_id", "score")


def chain_models(*models: PipelineModel) -> PipelineModel:
    """Concatenate the stages of the given models into a single pipeline model."""
    return PipelineModel([stage for model in models for stage in model.stages])


def _param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class ParamsTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base transformer that keeps all state in JSON-serialisable params, passed as keyword arguments."""

    def __init__(self, **values: Any):
        super().__init__()
        self._set(**values)


class FeatureCleaner(ParamsTransformer):
    """Adds missing indicators, caps outliers and imputes missing values with constants."""

    flagged = _param("flagged", "features that get a missing flag")
    caps = _param("caps", "lower and upper cap by feature")
    fills = _param("fills", "fill value by feature")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        caps = {name: Cap(*cap) for name, cap in self.getOrDefault(self.caps).items()}
        flagged = add_missing_indicators(dataset, self.getOrDefault(self.flagged))
        return impute_missing(
            cap_outliers(flagged, caps), self.getOrDefault(self.fills)
        )


class PredictorAssembler(ParamsTransformer):
    """Assembles the binned imputation predictors into the ``predictors`` vector, leaving source columns unchanged."""

    fills = _param("fills", "the predictors, each with what stands in for its gaps")
    cuts = _param("cuts", "where the bins of each predictor end")
    settings = _param(
        "settings", "the settings the regressor was fitted with, for the record"
    )
    training_rows = _param(
        "training_rows", "how many rows it was fitted on, for the record"
    )

    def bins(self) -> Column:
        """Return an array column with the bin number of each predictor."""
        fills = self.getOrDefault(self.fills)
        exprs = {
            name: f"coalesce({sql.present(name)}, {sql.double(fill)})"
            for name, fill in fills.items()
        }
        return bin_numbers(
            F.expr(sql.struct(exprs)),
            [[i] for i in range(len(fills))],
            self.getOrDefault(self.cuts),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("predictors", array_to_vector(self.bins()))


class EstimateImputer(ParamsTransformer):
    """Imputes each feature's missing values from its ``<feature>_estimate`` column."""

    features = _param("features", "the features to fill")
    constants = _param(
        "constants", "estimates of the features for which no regressor was fitted"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        constants = self.getOrDefault(self.constants).items()
        imputed_cols = {
            name: F.coalesce(F.expr(sql.present(name)), sql.quoted(f"{name}_estimate"))
            for name in self.getOrDefault(self.features)
        }
        with_estimates = dataset.withColumns(
            {f"{name}_estimate": F.lit(x) for name, x in constants}
        )
        return with_estimates.withColumns(imputed_cols).drop("predictors")


class StandardizingAssembler(ParamsTransformer):
    """Standardises the inputs and assembles them into the ``features`` vector."""

    scales = _param("scales", "mean and scale by input")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scales = {
            name: ScalerParams(*scale)
            for name, scale in self.getOrDefault(self.scales).items()
        }
        vector = array_to_vector(F.array(*map(sql.quoted, scales)))
        return standardize(dataset, scales).withColumn("features", vector)


class SegmentEncoder(ParamsTransformer):
    """Power-transforms the inputs and appends ``woe``, the weight of evidence of the row's segment."""

    powers = _param("powers", "Yeo-Johnson power, mean and scale by input")
    centres = _param("centres", "centre of each segment")
    woe = _param("woe", "weight of evidence of each segment")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        power_params = {
            name: YeoJohnsonParams(*params)
            for name, params in self.getOrDefault(self.powers).items()
        }
        centres, woe = (
            dict(enumerate(self.getOrDefault(p))) for p in (self.centres, self.woe)
        )
        return encode_segments(
            yeo_johnson_transform(dataset, power_params),
            list(power_params),
            centres,
            woe,
        )


class TermAssembler(ParamsTransformer):
    """Bins the selected polynomial terms and assembles them into the ``features`` vector."""

    terms = _param("terms", "names of the selected terms, in order")
    cuts = _param("cuts", "where the bins of each term end")
    settings = _param(
        "settings", "the settings the model was fitted with, for the record"
    )

    def bins(self) -> Column:
        """Return an array column with the bin number of each term."""
        return bin_numbers(
            *pack_term_factors(self.getOrDefault(self.terms)),
            self.getOrDefault(self.cuts),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector(self.bins()))
