"""Data preparation jobs (stage one): turn raw borrower data into imputed inputs, splits, folds and weights."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import FEATURES, IMPUTED, INPUTS, LABEL, SEED, Cap, Caps
from scorewarden.functions import sqltext as sql
from scorewarden.models.imputers import (
    RegressorSettings,
    compute_capped_medians,
    build_constant_imputer,
    fit_model_imputer,
    fit_regressors,
)
from scorewarden.models.release import Release
from scorewarden.operators import cleaning, missingness, splitting, weights
from scorewarden.operators.frames import (
    aggregate_features,
    create_parameter_table,
    spread,
    add_derived_columns,
)
from scorewarden.operators.profile import class_balance, feature_profile
from scorewarden.operators.stability import compute_feature_psi
from scorewarden.plans.drift import write_stability_table
from scorewarden.session import run_concurrently
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables


class PreparedData(NamedTuple):
    """Data preparation outputs: labelled and unlabelled data, the fitted imputer and train-validation drift."""

    labelled: DataFrame
    unlabelled: DataFrame
    imputer: PipelineModel
    stability: DataFrame


def prepare(
    labelled: DataFrame,
    unlabelled: DataFrame,
    caps: Caps,
    outputs: Outputs,
    fit_imputer: Callable[[DataFrame], PipelineModel] | None = None,
) -> PreparedData:
    """Cap outliers, flag and impute missing values, split the labelled data 70/30, and write tables and reports.

    Both datasets are imputed with the medians of all labelled rows or, if ``fit_imputer`` is given, with a model
    fitted on the training rows. The reports record the ``method`` and check the imputed values against it.
    """
    spark = outputs.spark
    medians, split_df, _, _ = run_concurrently(
        spark,
        lambda: compute_capped_medians(labelled, caps),
        lambda: splitting.stratified_split(labelled, "borrower_id"),
        lambda: outputs.report(
            "feature_profile", feature_profile(labelled, FEATURES), "feature"
        ),
        lambda: outputs.report(
            "cap_audit", cleaning.cap_audit(labelled, caps), "feature"
        ),
    )
    capped = cleaning.cap_outliers(labelled, caps)
    if fit_imputer is None:
        method, imputer, fill_values = (
            "median",
            build_constant_imputer(caps, medians),
            medians,
        )
    else:
        method, imputer, fill_values = (
            "model",
            fit_imputer(split_df.filter("split = 'train'")),
            dict.fromkeys(medians),
        )
        estimate_columns = {
            f"{name}_estimate": F.col(f"{name}_estimate") for name in IMPUTED
        }
        capped = add_derived_columns(capped, imputer.transform, **estimate_columns)
    imputed = imputer.transform(split_df).select("borrower_id", LABEL, "split", *INPUTS)
    train, validation, prepared_unlabelled = outputs.tables(
        train=imputed.filter("split = 'train'"),
        validation=imputed.filter("split = 'validation'"),
        unlabelled=imputer.transform(unlabelled),
    )
    prepared_labelled = train.union(validation)
    report = missingness.imputation_report(
        capped, prepared_labelled, "borrower_id", medians
    )
    medians_df = create_parameter_table(
        spark, list(fill_values.items()), "feature string, median double"
    )
    stability, *_ = run_concurrently(
        spark,
        lambda: write_stability_table(
            outputs, compute_feature_psi(train, validation, INPUTS)
        ),
        lambda: outputs.report(
            "imputation_report", report.withColumn("method", F.lit(method)), "feature"
        ),
        lambda: outputs.report(
            "class_balance", class_balance(prepared_labelled), "split"
        ),
        lambda: outputs.report(
            "medians", medians_df.withColumn("method", F.lit(method))
        ),
    )
    return PreparedData(prepared_labelled, prepared_unlabelled, imputer, stability)


def data_preparation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage one: cap, flag and impute borrower and application features, and split the borrowers 70/30.

    Writes the tables ``train``, ``validation`` and ``unlabelled``, and reports on the raw features,
    the caps, the medians, the imputation, the class balance and the stability of the split.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "data_preparation_run", output_dir)
    applications = tables.applications(*FEATURES)
    prepared = prepare(tables.borrowers(), applications, Release(tables).caps, outputs)
    combined = union_populations(prepared.labelled, prepared.unlabelled)
    return combined.select("origin", "row_id", LABEL, "split", *INPUTS)


def imputation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test the assumptions behind median imputation of income and dependents."""
    tables = Tables(spark, data_dir)
    raw = tables.borrowers()
    medians = cleaning.fit_medians(raw, IMPUTED)
    imputed = cleaning.impute_missing(raw, medians)
    report = missingness.imputation_report(raw, imputed, "borrower_id", medians)
    outputs = Outputs.of_job(tables, "imputation_report", output_dir)
    return outputs.report("imputation_report", report, "feature")


def impute_by_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regressors: RegressorSettings = RegressorSettings(),
) -> DataFrame:
    """Impute income and dependents for borrowers and applications using boosted regressors.

    Non-missing values are unchanged. Writes the ``imputed`` table and the ``filled_values`` report.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "impute_by_model", output_dir)
    release = Release(tables)
    borrowers = spread(tables.borrowers(), "borrower_id")
    imputer = fit_model_imputer(
        borrowers, _get_predictor_caps(release), release.fills, regressors
    )
    combined = imputer.transform(
        union_populations(borrowers, tables.applications(*FEATURES))
    )
    columns = (
        f"{name}{suffix}"
        for suffix in ("_missing", "", "_estimate")
        for name in IMPUTED
    )
    imputed = outputs.table("imputed", combined.select("origin", "row_id", *columns))
    imputation_counts = aggregate_features(
        imputed,
        IMPUTED,
        lambda name: {"n": "count(*)", "filled": f"sum({name}_missing)"},
        ["origin"],
    )
    outputs.report("filled_values", imputation_counts, "origin", "feature")
    return imputed


def imputer_validation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regressors: RegressorSettings = RegressorSettings(),
) -> DataFrame:
    """Validate the imputation regressors as standalone models against a median imputation baseline.

    Regressors and medians are fitted on the training split only. The regressors are saved under ``models``,
    reloaded and applied to every borrower and application. Writes ``estimates``, ``errors_by_cohort`` and,
    for live applications, ``errors_by_month``.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "imputer_validation_run", output_dir)
    release = Release(tables)
    borrowers = spread(
        splitting.stratified_split(tables.borrowers(), "borrower_id"), "borrower_id"
    )
    train = borrowers.filter("split = 'train'")
    models, medians = run_concurrently(
        spark,
        lambda: fit_regressors(
            train, _get_predictor_caps(release), release.fills, regressors
        ),
        lambda: cleaning.fit_medians(train, IMPUTED),
    )
    combined = union_populations(borrowers, tables.monthly_applications(*FEATURES))
    for name in IMPUTED:
        if name in models:
            outputs.model(name, models[name])
            combined = PipelineModel.load(outputs.model_path(name)).transform(combined)
        else:
            outputs.blank(f"models/{name}")

    def build_estimate_fields(name: str) -> dict[str, str]:
        return {
            "feature": sql.string(name),
            "cohort": "coalesce(split, 'live')",
            "observed": sql.present(name),
            "estimate": f"{name}_estimate" if name in models else sql.double(None),
            "median_fill": sql.double(medians[name]),
        }

    unpivot_expr = F.inline(
        F.expr(sql.array(sql.struct(build_estimate_fields(name)) for name in IMPUTED))
    )
    estimates = outputs.table(
        "estimates", combined.select("origin", "row_id", unpivot_expr, "month_start")
    )

    def write_error_report(name: str, df: DataFrame, group_column: str) -> None:
        errors = missingness.compute_imputation_errors(df, ["feature", group_column])
        outputs.report(name, errors, "feature", group_column, "method")

    run_concurrently(
        spark,
        partial(write_error_report, "errors_by_cohort", estimates, "cohort"),
        partial(
            write_error_report,
            "errors_by_month",
            estimates.filter("cohort = 'live'"),
            "month_start",
        ),
    )
    return estimates.drop("month_start")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Deterministically hold out exactly 30% of each class within each portfolio."""
    borrowers = (
        Tables(spark, data_dir).borrowers().select("borrower_id", "portfolio", LABEL)
    )
    return splitting.stratified_split(
        borrowers, "borrower_id", ["portfolio", LABEL], seed=seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign borrowers to cross-validation folds of equal size and default rate."""
    borrowers = Tables(spark, data_dir).borrowers().select("borrower_id", LABEL)
    return splitting.stratified_folds(borrowers, "borrower_id", folds, seed)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight borrowers so that both classes have equal total weight within each portfolio."""
    borrowers = (
        Tables(spark, data_dir).borrowers().select("borrower_id", "portfolio", LABEL)
    )
    return weights.add_balanced_weights(borrowers, ["portfolio"])


def union_populations(borrowers: DataFrame, applications: DataFrame) -> DataFrame:
    """Union borrowers and applications, identifying each row by ``origin`` and ``row_id``."""
    return borrowers.selectExpr(
        "'borrowers' AS origin", "borrower_id AS row_id", "*"
    ).unionByName(
        applications.selectExpr(
            "'applications' AS origin", "application_id AS row_id", "*"
        ),
        allowMissingColumns=True,
    )


def _get_predictor_caps(release: Release) -> Caps:
    """Return the release's caps, leaving the imputation targets uncapped."""
    return {**release.caps, **dict.fromkeys(IMPUTED, Cap())}
