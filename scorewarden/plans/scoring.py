"""Jobs that score with a release, backtest it out of time and compare it with a retrained challenger."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import FEATURES, INPUTS, LABEL
from scorewarden.models.champion import ChampionSettings, fit_champion
from scorewarden.models.imputers import build_constant_imputer
from scorewarden.models.release import Release
from scorewarden.models.steps import chain_models, score, unpivot_scores
from scorewarden.operators.frames import checkpoint, spread
from scorewarden.operators.metrics import evaluate
from scorewarden.operators.outcomes import meets_standard
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import MATURITY_CUTOFF, Tables

RETRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Score every application with both release models and write the ``scores`` table."""
    tables = Tables(spark, data_dir)
    scored_df = Release.current(tables, release_dir).with_both_scores(
        tables.applications(*FEATURES)
    )
    scores = scored_df.select(
        "application_id",
        "segment_id",
        "tree_score",
        "linear_score",
        "predicted_default",
    )
    return Outputs.of_job(tables, "score_applications", output_dir).table(
        "scores", scores
    )


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    matured_before: datetime = MATURITY_CUTOFF,
    release_dir: str | None = None,
) -> DataFrame:
    """Evaluate both release models on the development borrowers and on matured out-of-time applications."""
    tables = Tables(spark, data_dir)
    cohorts = build_backtest_cohorts(tables, matured_before)
    scored_df = unpivot_scores(
        Release.current(tables, release_dir).with_both_scores(cohorts),
        ["tree", "linear"],
    )
    return (
        evaluate(scored_df, ["model_id", "cohort"])
        .withColumns(
            {"model_name": F.col("model_id"), "meets_standard": meets_standard()}
        )
        .select("model_name", "cohort", "n", "auc", "ks", "brier", "meets_standard")
    )


def build_backtest_cohorts(tables: Tables, matured_before: datetime) -> DataFrame:
    """Union the label and features of borrowers and matured applications, tagging each row with its ``cohort``."""
    borrowers = spread(tables.borrowers(), "borrower_id")
    matured_df = tables.matured_applications(*FEATURES, before=matured_before)
    return borrowers.selectExpr("'development' AS cohort", LABEL, *FEATURES).union(
        matured_df.selectExpr("'out_of_time' AS cohort", LABEL, *FEATURES)
    )


def retrain_on_matured_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChampionSettings = ChampionSettings(),
    train_before: datetime = RETRAINING_CUTOFF,
    matured_before: datetime = MATURITY_CUTOFF,
) -> DataFrame:
    """Retrain the champion on matured applications and compare it with the release on an out-of-time holdout.

    Writes the ``retrained`` model, both models' ``scores`` and the validation ``comparison`` report.
    """
    tables = Tables(spark, data_dir)
    release = Release(tables)
    outputs = Outputs.of_job(tables, "retrain_on_matured_outcomes", output_dir)
    split_expr = F.when(F.col("applied_at") < train_before, "train").otherwise(
        "validation"
    )
    matured_df = release.stored_inputs(
        tables.matured_applications(*FEATURES, before=matured_before)
    )
    sample = checkpoint(
        matured_df.select("application_id", LABEL, split_expr.alias("split"), *INPUTS)
    )

    model = fit_champion(
        sample.filter("split = 'train'"), INPUTS, settings, "application_id"
    )
    outputs.model(
        "retrained",
        chain_models(build_constant_imputer(release.caps, release.fills), model),
    )
    scored_df = score(
        release.rescore(sample).withColumnRenamed("score", "stored_score"),
        model,
        "new_score",
    )
    scores = outputs.table("scores", scored_df.drop(*INPUTS))
    validation_scores = unpivot_scores(
        scores.filter("split = 'validation'"), ["stored", "new"]
    )
    comparison = evaluate(validation_scores, ["model_id"]).select(
        "model_id", "n", "auc", "ks"
    )
    outputs.report("comparison", comparison, "model_id")
    return scores
