"""End-to-end model assessment: data preparation, training, validation, explanations, risk tiering and summary."""

import json
from dataclasses import asdict, dataclass
from functools import partial
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import DEFAULT_CAPS, FEATURES, IMPUTED, INPUTS, Caps
from scorewarden.functions.numeric import round_half_even
from scorewarden.models.champion import ChampionSettings, RefitSettings
from scorewarden.models.imputers import RegressorSettings, fit_model_imputer
from scorewarden.models.release import Release
from scorewarden.models.steps import score, unpivot_scores
from scorewarden.operators.cleaning import assign_bands, cap_outliers, fit_medians
from scorewarden.operators.fairness import violates_four_fifths_rule
from scorewarden.operators.frames import (
    checkpoint,
    unpivot_features,
    create_parameter_table,
    spread,
)
from scorewarden.operators.sensitivity import sensitivity_rank
from scorewarden.operators.stability import MONITOR_PSI
from scorewarden.plans.explanation import write_explanations
from scorewarden.plans.governance import ValidationResults, risk_tiering_run, validate
from scorewarden.plans.preparation import PreparedData, prepare
from scorewarden.plans.training import (
    fit_and_save,
    build_standard_learners,
    write_cross_validation,
)
from scorewarden.session import run_concurrently
from scorewarden.sources.csv_files import read_observations
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables


@dataclass(frozen=True)
class AssessmentOptions:
    """Assessment settings: the imputation strategy, expensive steps to skip, and model hyperparameters."""

    imputation: Literal["median", "model"] = "median"
    skip_attributions: bool = False
    skip_sensitivity: bool = False
    champion: ChampionSettings = ChampionSettings()
    folds: ChampionSettings = RefitSettings()
    regressors: RegressorSettings = RegressorSettings()

    def __post_init__(self) -> None:
        if self.imputation not in ("median", "model"):
            raise ValueError(
                f"imputation must be 'median' or 'model', not {self.imputation!r}"
            )

    @property
    def skipped_outputs(self) -> list[str]:
        """The output names of the skipped steps."""
        explanation_outputs = ["attributions", "term_importance", "riskiest_borrower"]
        return (
            explanation_outputs * self.skip_attributions
            + ["sensitivity_rank"] * self.skip_sensitivity
        )


def full_validation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: AssessmentOptions = AssessmentOptions(),
) -> DataFrame:
    """Run all four stages, from raw borrower data to audit tables, and return a summary of the two new models.

    Writes each stage's usual outputs: the prepared tables and their reports, both models and their
    scores, the validation tables and checklist, the scorecard and the findings. Also writes the
    cross-validation results, attributions, sensitivity ranking and ``summary``. Outputs of skipped
    steps are cleared, and the ``manifest`` records the settings and whether the run completed.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "full_validation_run", output_dir)
    applications_df = tables.applications(*FEATURES)
    summary_df, _ = run_concurrently(
        spark,
        lambda: assess(
            tables.borrowers(), applications_df, Release(tables).caps, outputs, options
        ),
        lambda: risk_tiering_run(spark, data_dir, outputs.folder),
    )
    return summary_df


def assess_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labelled_path: str = "labelled.csv",
    unlabelled_path: str = "unlabelled.csv",
    options: AssessmentOptions = AssessmentOptions(),
) -> DataFrame:
    """Prepare, train and validate using only two CSV files or directories and the default outlier caps."""
    outputs = Outputs.of_job(Tables(spark, data_dir), "assess_csv_files", output_dir)
    input_dfs = (
        read_observations(spark, f"{data_dir}/{path}")
        for path in (labelled_path, unlabelled_path)
    )
    return assess(*input_dfs, DEFAULT_CAPS, outputs, options)


def assess(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    caps: Caps,
    outputs: Outputs,
    options: AssessmentOptions,
) -> DataFrame:
    """Prepare the data, train and validate the baseline and champion models, and write their ``summary``."""
    required_features = [name for name in FEATURES if name not in IMPUTED]
    if (
        null_row := unpivot_features(labelled_df, required_features)
        .filter("value IS NULL")
        .first()
    ):
        raise ValueError(
            f"a labelled row lacks {null_row.feature}; only {' and '.join(IMPUTED)} are imputed"
        )
    _write_manifest(outputs, options, "running")
    run_concurrently(
        outputs.spark,
        *(partial(outputs.blank, name) for name in options.skipped_outputs),
    )

    def fit_imputer(train_df: DataFrame) -> PipelineModel:
        medians = fit_medians(cap_outliers(train_df, caps), FEATURES)
        fallbacks = {name: median or 0.0 for name, median in medians.items()}
        return fit_model_imputer(train_df, caps, fallbacks, options.regressors)

    use_model_imputer = options.imputation == "model"
    prepared = prepare(
        labelled_df,
        unlabelled_df,
        caps,
        outputs,
        fit_imputer if use_model_imputer else None,
    )
    # An all-NULL feature has no median, so the models receive it as a constant.
    sample_df = checkpoint(
        assign_bands(spread(prepared.labelled, "borrower_id").fillna(0.0, IMPUTED))
    )
    summary_df, _ = run_concurrently(
        outputs.spark,
        lambda: _develop_and_validate(sample_df, prepared, outputs, options),
        lambda: write_cross_validation(sample_df, options.folds, outputs),
    )
    summary_df = outputs.report("summary", summary_df, "model_name")
    _write_manifest(outputs, options, "complete")
    return summary_df


def _write_manifest(outputs: Outputs, options: AssessmentOptions, status: str) -> None:
    """Write the run manifest. While the status is 'running', the directory may still hold an earlier run's outputs."""
    row = (status, " ".join(options.skipped_outputs), json.dumps(asdict(options)))
    schema = "status string, skipped_outputs string, options string"
    outputs.report("manifest", create_parameter_table(outputs.spark, [row], schema))


def _develop_and_validate(
    sample_df: DataFrame,
    prepared: PreparedData,
    outputs: Outputs,
    options: AssessmentOptions,
) -> DataFrame:
    spark = outputs.spark
    holdout_df = sample_df.filter("split = 'validation'")
    learners = build_standard_learners(options.champion)
    models, scores_df = fit_and_save(sample_df, prepared.imputer, learners, outputs)
    # Checkpoint to hide the literal from the optimiser, which would plan a join on it as a nested loop join.
    stability_df = checkpoint(
        prepared.stability.withColumn("model_id", F.lit("champion"))
    )
    model_pair_df = create_parameter_table(
        spark, [("champion", "baseline")], "model_id string, baseline_id string"
    )

    def write_sensitivity() -> None:
        ranking_df = sensitivity_rank(
            holdout_df, partial(score, model=models["champion"]), INPUTS
        )
        outputs.report("sensitivity_rank", ranking_df, "place")

    steps = [
        partial(
            validate,
            unpivot_scores(scores_df, models),
            lambda: stability_df,
            model_pair_df,
            outputs,
        )
    ]
    if not options.skip_attributions:
        steps.append(
            partial(write_explanations, holdout_df, models["champion"], outputs)
        )
    if not options.skip_sensitivity:
        steps.append(write_sensitivity)
    validation, *_ = run_concurrently(spark, *steps)
    return _build_summary(validation, scores_df, stability_df, models["champion"])


def _build_summary(
    validation: ValidationResults,
    scores_df: DataFrame,
    stability_df: DataFrame,
    champion: PipelineModel,
) -> DataFrame:
    min_impact_ratio_df = validation.fairness.groupBy("model_id").agg(
        F.min("dir").alias("min_dir")
    )
    num_trees = F.when(
        F.col("model_id") == "champion", champion.stages[-1].getNumTrees
    ).otherwise(0)
    num_drifted = stability_df.filter(round_half_even("psi") > MONITOR_PSI).count()
    return validation.benchmark.join(min_impact_ratio_df, "model_id", "left").select(
        F.col("model_id").alias("model_name"),
        (scores_df.count() - F.col("n")).alias("n_train"),
        F.col("n").alias("n_validation"),
        num_trees.alias("trees"),
        "auc",
        "ks",
        "gini",
        "auc_gap",
        "min_dir",
        violates_four_fifths_rule("min_dir").alias("four_fifths_violated"),
        F.lit(num_drifted).alias("drifted_inputs"),
    )
