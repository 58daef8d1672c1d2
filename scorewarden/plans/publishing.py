"""Job that trains models and publishes them as a release for downstream jobs."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import FEATURES, IMPUTED, LABEL
from scorewarden.models.champion import ChampionSettings, saved_trees
from scorewarden.models.imputers import build_constant_imputer
from scorewarden.models.publishing import build_release_tables
from scorewarden.models.release import Release, ReleaseRegistry
from scorewarden.models.steps import chain_models, score_models
from scorewarden.operators.cleaning import (
    FillValues,
    cap_outliers,
    fit_medians,
    add_missing_indicators,
)
from scorewarden.operators.frames import aggregate_features, checkpoint, spread
from scorewarden.operators.splitting import stratified_split
from scorewarden.plans.preparation import union_populations
from scorewarden.plans.training import build_standard_learners
from scorewarden.session import run_concurrently
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables

# Maps each saved model to the release column that reproduces its score.
_SCORE_COLUMN_BY_MODEL = {"champion": "tree_score", "baseline": "linear_score"}


def publish_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChampionSettings = ChampionSettings(),
    max_gap: float = 1e-9,
) -> DataFrame:
    """Train the champion and baseline, publish them as release tables, and verify score parity.

    Each run writes a versioned directory under ``releases`` with the saved ``models``, the three
    release tables, the borrower and application ``scores``, and each model's maximum score
    difference in ``score_gaps``. The release is promoted to current only after all writes finish
    and every difference is within ``max_gap``; otherwise the run fails and the previous release
    stays current. Pass ``output_dir`` to downstream jobs as their ``release_dir``.
    """
    tables = Tables(spark, data_dir)
    stored_release = Release(tables)
    registry = ReleaseRegistry(Outputs.of_job(tables, "publish_release", output_dir))
    version, outputs = registry.draft()
    borrowers, fill_values = run_concurrently(
        spark,
        lambda: checkpoint(
            spread(stratified_split(tables.borrowers(), "borrower_id"), "borrower_id")
        ),
        lambda: _compute_median_fills(tables.borrowers(), stored_release),
    )
    imputer = build_constant_imputer(
        stored_release.caps, {name: fill_values[name] for name in FEATURES}
    )
    learners = build_standard_learners(settings, stored_release.inputs)

    def fit_save_and_load(name: str) -> PipelineModel:
        outputs.model(
            name,
            chain_models(
                imputer,
                learners[name](imputer.transform(borrowers.filter("split = 'train'"))),
            ),
        )
        return PipelineModel.load(outputs.model_path(name))

    models = dict(
        zip(
            learners,
            run_concurrently(
                spark, *(partial(fit_save_and_load, name) for name in learners)
            ),
        )
    )
    trees = saved_trees(spark, models["champion"], outputs.model_path("champion"))
    release_tables = build_release_tables(
        spark,
        models["champion"],
        trees,
        models["baseline"],
        stored_release.caps,
        fill_values,
    )
    outputs.tables(**{f"{name}.parquet": df for name, df in release_tables.items()})

    new_release = Release(
        Tables(spark, outputs.folder),
        max_trees=settings.trees,
        max_segments=settings.segments,
    )
    scored_df = score_models(
        union_populations(borrowers, tables.applications(*FEATURES)), models
    )
    scores = new_release.with_both_scores(scored_df).select(
        "origin",
        "row_id",
        LABEL,
        "split",
        "segment_id",
        *_SCORE_COLUMN_BY_MODEL.values(),
        "champion_score",
        "baseline_score",
    )
    scores = outputs.table("scores", scores)
    score_diffs = outputs.report(
        "score_gaps", _compute_score_differences(scores, max_gap), "model"
    ).collect()
    if not all(diff.within_limit for diff in score_diffs):
        raise RuntimeError(
            f"release {version} is not current, as it scores unlike its models: {score_diffs}"
        )
    registry.make_current(version, settings.trees, settings.segments)
    return scores


def _compute_median_fills(borrowers: DataFrame, release: Release) -> FillValues:
    """Return the median of each capped input, or 0 if all of its values are missing."""
    medians = fit_medians(
        cap_outliers(add_missing_indicators(borrowers, IMPUTED), release.caps),
        release.inputs,
    )
    return {name: median or 0.0 for name, median in medians.items()}


def _compute_score_differences(scores: DataFrame, tolerance: float) -> DataFrame:
    def build_max_diff_agg(model_name: str) -> dict[str, str]:
        return {
            "largest_gap": f"max(coalesce(abs({model_name}_score - {_SCORE_COLUMN_BY_MODEL[model_name]}), double('inf')))"
        }

    score_diffs = aggregate_features(
        scores, _SCORE_COLUMN_BY_MODEL, build_max_diff_agg
    ).withColumnRenamed("feature", "model")
    return score_diffs.withColumn("within_limit", F.col("largest_gap") <= tolerance)
