"""Median and gradient-boosted imputers that turn raw features into complete model inputs.

Both are fitted on one table and can be applied to any other, which avoids leakage from holdout data.
"""

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.features import FEATURES, IMPUTED, SEED, Caps
from scorewarden.models.boosting import (
    booster_arguments,
    fit_trees,
    tie_breaking_weight,
    training_vectors,
)
from scorewarden.models.steps import FeatureCleaner, EstimateImputer, PredictorAssembler
from scorewarden.operators.cleaning import (
    FillValues,
    cap_outliers,
    impute_missing,
    fit_medians,
)
from scorewarden.operators.frames import partition_for_training
from scorewarden.operators.quantile_bins import quantile_cuts
from scorewarden.session import run_concurrently


@dataclass(frozen=True)
class RegressorSettings:
    """Hyperparameters for the imputation regressors. Each tree level costs one pass over the data.

    ``partitions`` sets the number of tasks, which otherwise depends on the row count. It does not affect the model.
    """

    trees: int = 100
    learning_rate: float = 0.05
    max_depth: int = 6
    min_leaf_rows: int = 20
    partitions: int | None = None
    seed: int = SEED

    def at_full_size(self) -> "RegressorSettings":
        """Return a copy with the production tree count, learning rate and depth."""
        return replace(self, trees=300, learning_rate=0.05, max_depth=6)


def compute_capped_medians(df: DataFrame, caps: Caps) -> FillValues:
    """Compute the exact medians of the imputed features after capping outliers."""
    return fit_medians(cap_outliers(df, caps), IMPUTED)


def build_constant_imputer(caps: Caps, fill_values: FillValues) -> PipelineModel:
    """Build a pipeline that adds missing indicators, caps outliers and imputes constants (``None`` skips imputing)."""
    feature_caps = {name: caps[name] for name in FEATURES}
    return PipelineModel(
        [FeatureCleaner(flagged=IMPUTED, caps=feature_caps, fills=dict(fill_values))]
    )


def fit_median_imputer(df: DataFrame, caps: Caps) -> PipelineModel:
    """Fit a median imputer on ``df``. A feature with no observed values is imputed with 0."""
    medians = compute_capped_medians(df, caps)
    return build_constant_imputer(
        caps, {name: median or 0.0 for name, median in medians.items()}
    )


def fit_regressors(
    df: DataFrame,
    caps: Caps,
    fallbacks: FillValues,
    settings: RegressorSettings = RegressorSettings(),
    key_col: str = "borrower_id",
) -> dict[str, PipelineModel]:
    """Fit one model per imputed feature with observed values. Each adds ``<feature>_estimate`` to raw rows.

    The predictors are the other features, never the label. Missing predictor values are filled from ``fallbacks``.
    """
    cleaner = build_constant_imputer(caps, {})
    cleaned = partition_for_training(
        cleaner.transform(df).select(key_col, *FEATURES), key_col, settings.partitions
    )
    predictor_fills = {
        name: fallbacks[name] for name in FEATURES if name not in IMPUTED
    }
    stats = cleaned.agg(
        *(
            F.struct(F.count(name), F.avg(F.col(name) ** 2)).alias(name)
            for name in IMPUTED
        )
    ).first()

    def fit(feature: str) -> tuple[str, PipelineModel]:
        n_rows, mean_square = stats[feature]
        observed = cleaned.filter(F.col(feature).isNotNull()).withColumn(
            "weight", tie_breaking_weight(key_col)
        )
        cuts = quantile_cuts(
            impute_missing(observed, predictor_fills), list(predictor_fills)
        )
        binner = PredictorAssembler(
            fills=predictor_fills,
            cuts=cuts,
            settings=asdict(settings),
            training_rows=n_rows,
        )
        regressor = GBTRegressor(
            featuresCol="predictors",
            labelCol=feature,
            predictionCol=f"{feature}_estimate",
            **booster_arguments(settings, mean_square),
        )
        train_df = training_vectors(
            observed, binner.bins(), [feature, "weight"], "predictors"
        )
        return feature, PipelineModel(
            [*cleaner.stages, binner, fit_trees(regressor, train_df, len(IMPUTED))]
        )

    return dict(
        run_concurrently(
            df.sparkSession, *(partial(fit, name) for name in IMPUTED if stats[name][0])
        )
    )


def fit_model_imputer(
    df: DataFrame,
    caps: Caps,
    fallbacks: FillValues,
    settings: RegressorSettings = RegressorSettings(),
) -> PipelineModel:
    """Fit an imputer based on ``fit_regressors``. A feature with no observed values uses its fallback."""
    regressors = fit_regressors(df, caps, fallbacks, settings)
    regressor_stages = (
        stage for model in regressors.values() for stage in model.stages[1:]
    )
    constants = {name: fallbacks[name] for name in IMPUTED if name not in regressors}
    imputer = EstimateImputer(features=IMPUTED, constants=constants)
    return PipelineModel(
        [*build_constant_imputer(caps, {}).stages, *regressor_stages, imputer]
    )
