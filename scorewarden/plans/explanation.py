"""Explainability and sensitivity analysis jobs for tree models.

Jobs load the release from the input tables, or the latest one published in ``release_dir`` if it is set.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import EXPECTED_SIGNS, FEATURES, SEED
from scorewarden.models.champion import (
    ChampionSettings,
    saved_ensemble,
    with_champion_log_odds,
)
from scorewarden.models.release import Release
from scorewarden.operators import attribution, sensitivity
from scorewarden.operators.cleaning import assign_bands
from scorewarden.operators.frames import repartition_evenly, spread
from scorewarden.operators.interactions import summarize_interactions
from scorewarden.operators.neighbours import nearest_neighbours
from scorewarden.operators.reasons import (
    score_counterfactuals,
    get_feature_reasons,
    summarize_reasons,
)
from scorewarden.operators.splitting import seeded_sample
from scorewarden.operators.trees import TreeEnsemble
from scorewarden.plans.training import (
    build_development_sample,
    fit_and_save,
    build_standard_learners,
)
from scorewarden.session import run_concurrently
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables


def shap_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Decompose each borrower's tree score into one SHAP value per term.

    Writes ``attributions``, which holds each borrower's terms, term values and SHAP values.
    """
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    outputs = Outputs.of_job(Tables(spark, data_dir), "shap_values", output_dir)
    shap_df = release.explain(borrowers, "borrower_id")
    breakdown = attribution.add_shap_breakdown(shap_df, release.ensemble)
    attributions_df = _write_attributions(breakdown, release.ensemble, outputs)
    return attributions_df.drop("term_values", "attributions")


def shap_importance(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Return the top 20 terms by SHAP importance, with the direction of each effect."""
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    effects = attribution.compute_term_effects(
        release.explain(borrowers), release.ensemble
    )
    return attribution.rank_shap_importance(effects)


def shap_interactions(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Summarize SHAP interaction values for pairs of terms across all borrowers."""
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    return summarize_interactions(release.segmented(borrowers), release.ensemble)


def sampled_shap_importance(
    spark: SparkSession,
    data_dir: str,
    size: int = 2000,
    seed: int = SEED,
    release_dir: str | None = None,
) -> DataFrame:
    """Estimate each term's SHAP importance from a uniform sample, for use when a full run is too expensive."""
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    sample = repartition_evenly(
        seeded_sample(tables.borrowers(), "borrower_id", size, seed), "borrower_id"
    )
    effects = attribution.compute_term_effects(
        release.explain(sample), release.ensemble
    )
    return effects.selectExpr("term", "n AS sample_n", "mean_abs")


def shap_top_risk(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Return the per-term SHAP values for the highest-risk borrower."""
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    scored = release.with_tree_score(borrowers)
    return attribution.explain_highest_risk(scored, release.ensemble, "borrower_id")


def shap_direction_check(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Check that each feature's effect on the tree score has the sign expected from credit theory."""
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    effects = attribution.compute_term_effects(
        release.explain(borrowers), release.ensemble
    )
    return attribution.check_effect_directions(effects, EXPECTED_SIGNS)


def age_attribution_by_band(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compute the SHAP contribution of age, including its interaction terms, per portfolio and age band."""
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    group_keys = ["portfolio", "band"]
    shap_df = release.explain(assign_bands(borrowers), *group_keys)
    return attribution.compute_feature_effect(
        shap_df, release.ensemble, "age", group_keys
    )


def high_risk_reasons(
    spark: SparkSession, data_dir: str, reasons: int = 3, release_dir: str | None = None
) -> DataFrame:
    """List the terms that raise the score most for every applicant predicted to default."""
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    predicted_defaults = _get_predicted_defaults(
        release.with_tree_score(tables.applications(*FEATURES))
    )
    shap_df = attribution.shap_values(
        predicted_defaults, release.ensemble, ["application_id", "tree_score"]
    )
    return attribution.get_top_reasons(shap_df, release.ensemble, reasons).select(
        "application_id", "place", "term", "attribution", "tree_score"
    )


def reason_code_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reasons: int = 3,
    release_dir: str | None = None,
) -> DataFrame:
    """Derive feature-level reason codes for each predicted default and check that they raise the score.

    Writes the ``reasons`` table with each reason's attribution and the application's counterfactual score without it.
    """
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    features = [name for name in release.inputs if name in FEATURES]
    inputs = release.stored_inputs(tables.applications(*FEATURES)).withColumn(
        "given", F.struct(*release.inputs)
    )
    predicted_defaults = _get_predicted_defaults(release.scored_inputs(inputs))
    shap_df = attribution.shap_values(
        predicted_defaults,
        release.ensemble,
        ["application_id", "given", "log_odds", "tree_score"],
    )
    reason_codes = get_feature_reasons(
        shap_df, release.ensemble, features, reasons
    ).selectExpr("* EXCEPT (given)", "given.*")
    counterfactuals = score_counterfactuals(
        reason_codes, release.scored_inputs, release.inputs, release.fills
    ).drop(*release.inputs)
    reasons_df = Outputs.of_job(tables, "reason_code_validation", output_dir).table(
        "reasons", counterfactuals
    )
    return summarize_reasons(reasons_df, features, reasons)


def similar_borrower_check(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compare each borrower's segment, score and decision with those of their nearest neighbour."""
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    comparison_columns = ["segment_id", "tree_score", "predicted_default"]
    return nearest_neighbours(
        release.with_tree_score(borrowers),
        release.inputs,
        "borrower_id",
        comparison_columns,
    ).selectExpr(
        "borrower_id",
        "segment_id",
        "tree_score",
        "neighbour.borrower_id AS neighbour_id",
        "distance",
        "neighbour.segment_id AS neighbour_segment_id",
        "neighbour.tree_score AS neighbour_score",
        "predicted_default <> neighbour.predicted_default AS decision_differs",
    )


def explain_trained_champion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChampionSettings = ChampionSettings(),
) -> DataFrame:
    """Train and save a champion model, compute SHAP values for its validation set, and summarize each term.

    Each row holds a term's importance rank (``place``), whether it is in the top 20, and its value and
    attribution for the highest-risk validation borrower. See ``write_explanations`` for the outputs.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "explain_trained_champion", output_dir)
    sample, imputer = build_development_sample(tables)
    learners = {"champion": build_standard_learners(settings)["champion"]}
    models, _ = fit_and_save(sample, imputer, learners, outputs)
    return write_explanations(
        sample.filter("split = 'validation'"), models["champion"], outputs
    )


def write_explanations(
    rows: DataFrame, champion: PipelineModel, outputs: Outputs
) -> DataFrame:
    """Write ``attributions``, ``term_importance`` and ``riskiest_borrower`` for the saved champion model."""
    ensemble = saved_ensemble(outputs.spark, champion, outputs.model_path("champion"))
    scored = with_champion_log_odds(rows, champion)

    def write_attributions_and_importance() -> DataFrame:
        attributions_df = _write_attributions(
            attribution.shap_values(scored, ensemble, ["borrower_id"]),
            ensemble,
            outputs,
        )
        effects = attribution.compute_term_effects(
            attribution.shap_structs_to_arrays(attributions_df, ensemble), ensemble
        )
        ranked = attribution.rank_shap_importance(effects, top=None)
        ranked = ranked.selectExpr(
            "*", f"place <= {attribution.TOP_TERMS} AS among_top"
        )
        return outputs.report("term_importance", ranked, "place")

    top_risk = attribution.explain_highest_risk(scored, ensemble, "borrower_id")
    importance_report, top_risk_report = run_concurrently(
        outputs.spark,
        write_attributions_and_importance,
        lambda: outputs.report("riskiest_borrower", top_risk, "term"),
    )
    return importance_report.join(top_risk_report, "term")


def perturbation_deltas(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compute the change in mean tree score per portfolio when each input in turn is perturbed by 10%."""
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    inputs = release.stored_inputs(borrowers)
    return sensitivity.compute_perturbation_deltas(
        inputs, release.rescore, release.inputs, ["portfolio"]
    )


def sensitivity_rank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Rank the inputs by the change in mean tree score under a 10% perturbation, and write the ranking."""
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    outputs = Outputs.of_job(Tables(spark, data_dir), "sensitivity_rank", output_dir)
    inputs = release.stored_inputs(borrowers)
    ranking = sensitivity.sensitivity_rank(inputs, release.rescore, release.inputs)
    return outputs.report("sensitivity_rank", ranking, "place")


def auc_sensitivity(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Rank the inputs by the change in the tree model's AUC under a 10% perturbation."""
    release, borrowers = _load_release_and_borrowers(spark, data_dir, release_dir)
    inputs = release.stored_inputs(borrowers)
    return sensitivity.compute_auc_sensitivity(inputs, release.rescore, release.inputs)


def monotonicity_check(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Sweep each feature over its range and count borrowers whose score violates the expected monotonic direction."""
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    inputs = release.stored_inputs(tables.borrowers().select("borrower_id", *FEATURES))
    return sensitivity.check_monotonicity(
        inputs, release.scored_inputs, EXPECTED_SIGNS, "borrower_id"
    )


def _get_predicted_defaults(scored: DataFrame) -> DataFrame:
    return repartition_evenly(scored.filter("predicted_default = 1"), "application_id")


def _write_attributions(
    shap_df: DataFrame, ensemble: TreeEnsemble, outputs: Outputs
) -> DataFrame:
    attributions_df = attribution.shap_arrays_to_structs(shap_df, ensemble)
    return outputs.table("attributions", attributions_df, dictionary=False)


def _load_release_and_borrowers(
    spark: SparkSession, data_dir: str, release_dir: str | None
) -> tuple[Release, DataFrame]:
    tables = Tables(spark, data_dir)
    return Release.current(tables, release_dir), spread(
        tables.borrowers(), "borrower_id"
    )
