"""Stage two jobs: model training and retraining experiments."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import IMPUTED, INPUTS, LABEL
from scorewarden.models import cross_validation
from scorewarden.models.champion import (
    PATIENCE,
    ChampionSettings,
    ChampionTrainer,
    RefitSettings,
    fit_champion,
)
from scorewarden.models.imputers import (
    RegressorSettings,
    fit_median_imputer,
    fit_model_imputer,
)
from scorewarden.models.logistic import (
    get_baseline_coefficients,
    fit_baseline,
    fit_baselines_by_group,
)
from scorewarden.models.release import Release
from scorewarden.models.steps import chain_models, score, score_models, unpivot_scores
from scorewarden.operators import fairness
from scorewarden.operators.cleaning import (
    assign_bands,
    add_missing_indicators,
    select_features,
)
from scorewarden.operators.frames import checkpoint, create_parameter_table, spread
from scorewarden.operators.metrics import calibration_curve, evaluate
from scorewarden.operators.splitting import HOLD_OUT, stratified_split
from scorewarden.session import run_concurrently
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables

Learner = Callable[[DataFrame], PipelineModel]

# The grid search fits twenty ensembles, half of them at depth 8, so each uses fewer boosting rounds.
SEARCH_SETTINGS = RefitSettings(trees=25, learning_rate=0.2)
SEARCH_DEGREES = (1, 2)
SEARCH_DEPTHS = (3, 8)

# Allow enough boosting rounds to overfit, so that early stopping triggers before the tree limit.
EARLY_STOPPING_SETTINGS = ChampionSettings(trees=1000, learning_rate=0.25)

_RELOAD_TOLERANCE = 1e-12


def build_development_sample(
    tables: Tables, held_out: Mapping[str, float] = HOLD_OUT
) -> tuple[DataFrame, PipelineModel]:
    """Return the median-imputed borrower inputs with ``split`` and age ``band``, and the fitted imputer."""
    borrowers = tables.borrowers()
    imputer, split_df = run_concurrently(
        tables.spark,
        lambda: fit_median_imputer(borrowers, Release(tables).caps),
        lambda: stratified_split(borrowers, "borrower_id", held_out=held_out),
    )
    sample = imputer.transform(assign_bands(spread(split_df, "borrower_id")))
    return (
        checkpoint(sample.select("borrower_id", LABEL, "band", "split", *INPUTS)),
        imputer,
    )


def build_standard_learners(
    settings: ChampionSettings, inputs: Sequence[str] = INPUTS
) -> dict[str, Learner]:
    """Return learners for the logistic baseline and the boosted champion, both using the same inputs."""
    return {
        "baseline": lambda train_df: fit_baseline(train_df, inputs),
        "champion": lambda train_df: fit_champion(train_df, inputs, settings),
    }


def fit_and_save(
    sample: DataFrame,
    imputer: PipelineModel,
    learners: Mapping[str, Learner],
    outputs: Outputs,
) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Fit each learner on the train split, save the model under its name, and write ``scores`` for all rows.

    Saved pipelines start with the ``imputer`` and accept raw rows; the returned models expect
    preprocessed inputs.
    """
    spark = outputs.spark
    train_df = sample.filter("split = 'train'")
    fitted_models = run_concurrently(
        spark, *(partial(learner, train_df) for learner in learners.values())
    )
    models = dict(zip(learners, fitted_models))
    scores, *_ = run_concurrently(
        spark,
        lambda: outputs.table("scores", score_models(sample, models).drop(*INPUTS)),
        *(
            partial(outputs.model, name, chain_models(imputer, model))
            for name, model in models.items()
        ),
    )
    return models, scores


def verify_saved_models(
    raw: DataFrame, scores: DataFrame, names: Sequence[str], outputs: Outputs
) -> None:
    """Reload the saved models and raise ``RuntimeError`` unless they reproduce ``scores`` for all ``raw`` rows.

    Rows with duplicate IDs are compared by their minimum and maximum score.
    """
    load_tasks = (
        partial(PipelineModel.load, outputs.model_path(name)) for name in names
    )
    rescored_df = score_models(
        raw, dict(zip(names, run_concurrently(outputs.spark, *load_tasks)))
    )
    columns = ["borrower_id", *(f"{name}_score" for name in names)]
    combined_df = rescored_df.selectExpr(*columns, "true AS saved").union(
        scores.selectExpr(*columns, "false AS saved")
    )

    def build_score_diff(name: str) -> Column:
        saved_score = f"IF(saved, {name}_score, NULL)"
        fitted_score = f"IF(saved, NULL, {name}_score)"
        diff_exprs = ", ".join(
            f"abs({agg}({saved_score}) - {agg}({fitted_score}))"
            for agg in ("min", "max")
        )
        return F.expr(f"coalesce(greatest({diff_exprs}), double('inf'))").alias(name)

    max_diffs = (
        combined_df.groupBy("borrower_id")
        .agg(*map(build_score_diff, names))
        .agg(*map(F.max, names))
    )
    for name, max_diff in zip(names, max_diffs.first()):
        if not max_diff <= _RELOAD_TOLERANCE:
            raise RuntimeError(
                f"the saved {name} scores up to {max_diff} away from the fitted one"
            )


def model_development_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChampionSettings = ChampionSettings(),
) -> DataFrame:
    """Run stage two: train and save the baseline and the champion, and score every borrower.

    Writes both ``models``, the ``scores`` table and the validation ``calibration`` report. The run
    fails unless the reloaded models reproduce the scores from the raw borrower data.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "model_development_run", output_dir)
    sample, imputer = build_development_sample(tables)
    models, scores = fit_and_save(
        sample, imputer, build_standard_learners(settings), outputs
    )
    calibration = calibration_curve(
        _stack_validation_scores(scores, models), ["model_id"]
    )
    run_concurrently(
        spark,
        partial(outputs.report, "calibration", calibration, "model_id", "bin_no"),
        partial(
            verify_saved_models,
            spread(tables.borrowers(), "borrower_id"),
            scores,
            list(models),
            outputs,
        ),
    )
    return scores.drop("band")


def age_blind_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChampionSettings = ChampionSettings(),
) -> DataFrame:
    """Retrain the champion without age and evaluate it as a less discriminatory alternative.

    The age-blind model uses the champion's hyperparameters to isolate the effect of dropping age.
    Writes the three ``models``, their ``scores``, and the ``fairness_table``,
    ``alternative_summary`` and ``alternative_verdict`` reports.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "age_blind_retraining", output_dir)
    sample, imputer = build_development_sample(tables)
    age_blind_learner = partial(
        fit_champion, inputs=select_features(sample, ["age"]), settings=settings
    )
    learners = {**build_standard_learners(settings), "blind": age_blind_learner}
    models, scores = fit_and_save(sample, imputer, learners, outputs)

    validation_scores = _stack_validation_scores(scores, models)
    keys = ["model_id"]
    metrics, band_metrics = run_concurrently(
        spark,
        lambda: evaluate(validation_scores, keys),
        lambda: outputs.report(
            "fairness_table",
            fairness.fairness_table(validation_scores, keys),
            *keys,
            "band",
        ),
    )
    summary = fairness.alternative_summary(metrics, band_metrics)
    summary = outputs.report("alternative_summary", summary, *keys)
    model_pair = create_parameter_table(
        spark, [("champion", "blind")], "model_id string, blind_id string"
    )
    outputs.report(
        "alternative_verdict", fairness.alternative_verdict(model_pair, summary)
    )
    return scores


def logistic_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic baseline on all borrowers, save it, and return its coefficients.

    Skips fitting and returns an empty DataFrame if the label has only one class.
    """
    tables = Tables(spark, data_dir)
    borrowers, coefficients = tables.borrowers(), []
    if borrowers.select(LABEL).distinct().count() == 2:
        imputer = fit_median_imputer(borrowers, Release(tables).caps)
        model = fit_baseline(imputer.transform(borrowers), INPUTS)
        outputs = Outputs.of_job(tables, "logistic_baseline", output_dir)
        outputs.model("baseline", chain_models(imputer, model))
        coefficients = get_baseline_coefficients(model)
    schema = "term string, input_mean double, input_scale double, coefficient double, objective double"
    return create_parameter_table(spark, coefficients, schema)


def logistic_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic baseline per portfolio, sharing each pass over the data across all portfolios."""
    tables = Tables(spark, data_dir)
    imputer = fit_median_imputer(tables.borrowers(), Release(tables).caps)
    imputed_df = imputer.transform(spread(tables.borrowers(), "borrower_id"))
    return fit_baselines_by_group(imputed_df, INPUTS, ["portfolio"])


def cross_validate_champion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChampionSettings = RefitSettings(),
) -> DataFrame:
    """Cross-validate the champion on five folds of the train split to distinguish overfitting from split variance."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "cross_validate_champion", output_dir)
    sample, _ = build_development_sample(tables)
    return write_cross_validation(sample, settings, outputs)


def write_cross_validation(
    sample: DataFrame, settings: ChampionSettings, outputs: Outputs
) -> DataFrame:
    """Cross-validate on the train split and write ``fold_scores`` and the ``cross_validation`` report."""
    train_df = sample.filter("split = 'train'")
    scores = cross_validation.fold_scores(train_df, "borrower_id", INPUTS, [settings])
    fold_metrics = cross_validation.fold_metrics(outputs.table("fold_scores", scores))
    return outputs.report(
        "cross_validation", cross_validation.cv_summary(fold_metrics), "fold"
    )


def simpler_champion_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChampionSettings = SEARCH_SETTINGS,
) -> DataFrame:
    """Select the champion's polynomial degree and tree depth by cross-validated grid search.

    Writes the ``fold_scores`` of every candidate.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "simpler_champion_search", output_dir)
    imputer = fit_median_imputer(tables.borrowers(), Release(tables).caps)
    imputed_df = imputer.transform(tables.borrowers())
    param_grid = [
        replace(settings, degree=degree, max_depth=depth)
        for degree in SEARCH_DEGREES
        for depth in SEARCH_DEPTHS
    ]
    scores = cross_validation.fold_scores(imputed_df, "borrower_id", INPUTS, param_grid)
    param_columns = cross_validation.VERSION_COLUMNS
    fold_metrics = cross_validation.fold_metrics(
        outputs.table("fold_scores", scores), param_columns
    )
    return cross_validation.choose_version(fold_metrics, param_columns)


def early_stopped_champion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChampionSettings = EARLY_STOPPING_SETTINGS,
    patience: int = PATIENCE,
) -> DataFrame:
    """Train the champion with early stopping on a 20% holdout of the train rows.

    Boosting stops after ``patience`` trees without improvement, or at ``settings.trees``. Writes the
    model and the ``losses`` for each tree count evaluated.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "early_stopped_champion", output_dir)
    sample, imputer = build_development_sample(tables, {**HOLD_OUT, "stopping": 0.2})
    trainer = ChampionTrainer(sample.filter("split = 'train'"), INPUTS, settings)
    model, losses = trainer.fit_early_stopped(
        sample.filter("split = 'stopping'"), settings, patience
    )
    outputs.model("champion", chain_models(imputer, model))
    schema = "trees int, train_loss double, stopping_loss double"
    outputs.report("losses", create_parameter_table(spark, losses, schema), "trees")
    num_trees = F.lit(model.stages[-1].getNumTrees).alias("trees")
    return score(sample, model).select(
        "borrower_id", LABEL, "split", "score", num_trees
    )


def imputation_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regressors: RegressorSettings = RegressorSettings(),
) -> DataFrame:
    """Compare the baseline's borrower scores under median and model-based imputation.

    Both imputers are fitted on the train split only. Writes the ``scores`` table and the
    ``auc_comparison`` report.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "imputation_comparison", output_dir)
    release = Release(tables)
    borrowers = spread(
        stratified_split(tables.borrowers(), "borrower_id"), "borrower_id"
    )
    train_df = checkpoint(borrowers.filter("split = 'train'"))

    def fit_baseline_pipeline(imputer: PipelineModel) -> PipelineModel:
        # Checkpoint to avoid recomputing the imputation on each of the baseline's passes over the data.
        imputed_df = checkpoint(imputer.transform(train_df).select(LABEL, *INPUTS))
        return chain_models(imputer, fit_baseline(imputed_df, INPUTS))

    median_pipeline, model_based_pipeline = run_concurrently(
        spark,
        lambda: fit_baseline_pipeline(fit_median_imputer(train_df, release.caps)),
        lambda: fit_baseline_pipeline(
            fit_model_imputer(train_df, release.caps, release.fills, regressors)
        ),
    )
    models = {"median": median_pipeline, "model": model_based_pipeline}
    is_imputed = F.expr(" OR ".join(f"{name}_missing = 1" for name in IMPUTED)).alias(
        "imputed"
    )
    scores = score_models(add_missing_indicators(borrowers, IMPUTED), models).select(
        "borrower_id", LABEL, is_imputed, "split", "median_score", "model_score"
    )
    scores = outputs.table("scores", scores)
    aucs = evaluate(_stack_validation_scores(scores, models), ["model_id"]).agg(
        *(
            F.expr(f"max(auc) FILTER (WHERE model_id = '{name}') AS {name}_auc")
            for name in models
        )
    )
    outputs.report(
        "auc_comparison", aucs.selectExpr("*", "model_auc - median_auc AS difference")
    )
    return scores


def _stack_validation_scores(
    scores: DataFrame, model_names: Iterable[str]
) -> DataFrame:
    return unpivot_scores(scores.filter("split = 'validation'"), model_names)
