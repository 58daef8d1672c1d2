"""Jobs that build an auditable challenger model: monotone WOE bins and a points scorecard fitted on them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorewarden.features import FEATURES
from scorewarden.models.release import Release
from scorewarden.models.scorecard import PointScale, fit_scorecard, apply_scorecard
from scorewarden.models.steps import unpivot_scores
from scorewarden.operators.cleaning import cap_outliers
from scorewarden.operators.frames import spread
from scorewarden.operators.metrics import evaluate
from scorewarden.operators.monotone_bins import BinLimits, fit_monotone_bins
from scorewarden.plans.preparation import union_populations
from scorewarden.plans.scoring import build_backtest_cohorts
from scorewarden.session import run_concurrently
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import MATURITY_CUTOFF, Tables


def monotone_woe_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: BinLimits = BinLimits(),
) -> DataFrame:
    """Fit each capped feature's most informative bins with monotone weight of evidence, and write ``woe_map``."""
    tables = Tables(spark, data_dir)
    bins_df = fit_monotone_bins(
        cap_outliers(tables.borrowers(), Release(tables).caps), FEATURES, limits
    )
    return Outputs.of_job(tables, "monotone_woe_bins", output_dir).table(
        "woe_map", bins_df
    )


def scorecard_challenger_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: BinLimits = BinLimits(),
    scale: PointScale = PointScale(),
    matured_before: datetime = MATURITY_CUTOFF,
) -> DataFrame:
    """Fit a points scorecard on all borrowers, score borrowers and applicants, and compare it with the release.

    Writes ``woe_map`` and ``scorecard``, then reads the scorecard back to compute ``scores``. The ``comparison``
    report has the AUC and KS of the scorecard and both stored models, on borrowers and on matured applications.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "scorecard_challenger_run", output_dir)
    release = Release(tables)
    borrowers_df = spread(tables.borrowers(), "borrower_id")
    bins_df = monotone_woe_bins(spark, data_dir, outputs.folder, limits)
    scorecard_df = outputs.table(
        "scorecard",
        fit_scorecard(cap_outliers(borrowers_df, release.caps), bins_df, scale),
    )

    def write_scores() -> DataFrame:
        capped_df = cap_outliers(
            union_populations(borrowers_df, tables.applications(*FEATURES)),
            release.caps,
        )
        return outputs.table(
            "scores",
            apply_scorecard(capped_df, scorecard_df).select(
                "origin", "row_id", "score", "points"
            ),
        )

    def write_comparison() -> None:
        cohorts_df = apply_scorecard(
            cap_outliers(build_backtest_cohorts(tables, matured_before), release.caps),
            scorecard_df,
        )
        scored_df = release.with_both_scores(
            cohorts_df.withColumnRenamed("score", "scorecard_score")
        )
        metrics_df = evaluate(
            unpivot_scores(scored_df, ["scorecard", "tree", "linear"]),
            ["model_id", "cohort"],
        )
        outputs.report(
            "comparison",
            metrics_df.select("model_id", "cohort", "n", "auc", "ks"),
            "cohort",
            "model_id",
        )

    return run_concurrently(spark, write_scores, write_comparison)[0]
