"""Tests that trained models converge or outperform a naive baseline, and that reported metrics match their scores."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from scorewarden.features import IMPUTED, INPUTS
from scorewarden.models.imputers import RegressorSettings
from scorewarden.models.steps import score
from scorewarden.plans import preparation, training
from scorewarden.plans.preparation_sql import PREPARED_INPUTS
from scorewarden.plans.scoring_sql import APPLICATION_SCORES
from tests.support import pairwise_auc, read_report, run_sql, to_pandas

FEW_REGRESSORS = RegressorSettings(trees=2, learning_rate=0.15)


def load_borrowers_with_inputs(data_dir):
    query = f"""
        SELECT borrower_id, portfolio, defaulted, inputs.*
        FROM ({PREPARED_INPUTS}) inputs JOIN borrowers ON row_id = borrower_id
        WHERE origin = 'borrowers'"""
    return run_sql(query, data_dir).to_pandas()


def assert_logistic_optimum(pdf, coefficients):
    """Assert that the reported objective is correct and that a Newton step would barely reduce it."""
    x = pdf[list(INPUTS)].to_numpy()
    y = pdf.defaulted.to_numpy()
    x = (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    x = np.column_stack([np.ones(len(x)), x])
    beta = coefficients.set_index("term").coefficient[["intercept", *INPUTS]].to_numpy()
    weight = 0.1 * len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0] + [1] * len(INPUTS))
    margin = x @ beta
    p = 1 / (1 + np.exp(-margin))
    objective = (
        weight @ (np.logaddexp(0, margin) - y * margin) + beta @ penalty @ beta / 2
    )
    gradient = (weight * (p - y)) @ x + penalty @ beta
    step = np.linalg.solve((x.T * weight * p * (1 - p)) @ x + penalty, gradient)
    assert coefficients.objective.tolist() == approx([objective] * 13, rel=1e-9)
    assert gradient @ step / 2 < 1e-8 * objective


def assert_beats_utilization(scores, score_col, data_dir):
    validation_pdf = scores[scores.split == "validation"].merge(
        load_borrowers_with_inputs(data_dir)
    )
    naive_auc = pairwise_auc(validation_pdf.defaulted, validation_pdf.utilization)
    assert scores[score_col].between(0, 1).all()
    assert (
        pairwise_auc(validation_pdf.defaulted, validation_pdf[score_col])
        > naive_auc + 0.03
    )


def utilization_auc(data_dir):
    borrowers = load_borrowers_with_inputs(data_dir)
    return pairwise_auc(borrowers.defaulted, borrowers.utilization)


def lowest_impact_ratio(scores, score_col):
    approval_rates = (
        (scores[score_col] < scores[score_col].median())
        .groupby(scores.band)
        .mean()
        .round(4)
    )
    return round(approval_rates.min() / approval_rates.max(), 4)


def assert_reloads(raw_df, model_path, scores, score_col):
    rescored = to_pandas(
        score(raw_df, PipelineModel.load(str(model_path)), "again")
    ).merge(scores, on="borrower_id")
    assert len(rescored) == len(scores)
    assert rescored["again"].tolist() == approx(rescored[score_col].tolist(), abs=1e-12)


@pytest.mark.job(training.logistic_baseline, "awkward_dir")
def test_baseline_converges_to_optimum(run, awkward_dir):
    coefficients = run.table.to_pandas()
    assert_logistic_optimum(load_borrowers_with_inputs(awkward_dir), coefficients)
    assert len(PipelineModel.load(str(run.folder / "models/baseline")).stages) == 3


@pytest.mark.job(training.logistic_by_portfolio, "awkward_dir")
def test_model_converges_for_each_portfolio_with_both_classes(run, awkward_dir):
    result_pdf = run.table.to_pandas()
    portfolios = dict(
        list(load_borrowers_with_inputs(awkward_dir).groupby("portfolio"))
    )
    assert set(result_pdf.portfolio) == {
        key for key, group in portfolios.items() if group.defaulted.nunique() == 2
    }
    for name, coefficients in result_pdf.groupby("portfolio"):
        assert set(coefficients.n) == {len(portfolios[name])}
        assert_logistic_optimum(portfolios[name], coefficients)


@pytest.mark.job(
    preparation.imputer_validation_run, "medium_dir", regressors=FEW_REGRESSORS
)
def test_regressors_are_validated_against_training_median(run):
    pdf = run.table.to_pandas()
    errors = read_report(run.folder / "errors_by_cohort").set_index(
        ["feature", "cohort", "method"]
    )
    assert (
        not pdf.duplicated(["origin", "row_id", "feature"]).any()
        and np.isfinite(pdf.estimate).all()
    )
    for (feature, cohort), group in pdf.groupby(["feature", "cohort"]):
        assert group[["estimate", "observed"]].dropna().rank().corr().iloc[0, 1] > 0.05
        for method in ("estimate", "median_fill"):
            error = group[method] - group.observed
            metrics = [
                error.count(),
                error.mean(),
                error.abs().mean(),
                (error**2).mean() ** 0.5,
                error.isna().mean(),
            ]
            assert errors.loc[feature, cohort, method].tolist() == approx(metrics)
        if cohort == "train":
            vector_stage = PipelineModel.load(
                str(run.folder / "models" / feature)
            ).stages[1]
            assert vector_stage.getOrDefault("training_rows") == group.observed.count()
            assert set(pdf[pdf.feature == feature].median_fill) == {
                group.observed.median()
            }
    assert (
        read_report(run.folder / "errors_by_month").n.sum()
        == errors.xs("live", level="cohort").n.sum()
    )


@pytest.mark.job(preparation.impute_by_model, "medium_dir", regressors=FEW_REGRESSORS)
def test_model_imputation_preserves_observed_values_and_outperforms_mean(
    run, medium_dir
):
    pdf = run.table.to_pandas()
    raw_pdf = run_sql("FROM borrowers", medium_dir).to_pandas().set_index("borrower_id")
    borrowers = pdf[pdf.origin == "borrowers"].set_index("row_id")
    imputed_counts = (
        read_report(run.folder / "filled_values").groupby("feature").filled.sum()
    )
    for name in IMPUTED:
        observed = raw_pdf[name].dropna()
        imputed = pdf[pdf[f"{name}_missing"] == 1]
        assert np.isfinite(pdf[f"{name}_estimate"]).all()
        assert (imputed[name] == imputed[f"{name}_estimate"]).all() and imputed_counts[
            name
        ] == len(imputed) > 0
        assert (borrowers[name][observed.index] == observed).all()
        assert ((borrowers[f"{name}_estimate"] - observed) ** 2).mean() < observed.var(
            ddof=0
        )


@pytest.mark.job(
    training.imputation_comparison, "medium_dir", regressors=FEW_REGRESSORS
)
def test_baseline_outperforms_utilization_with_both_imputation_methods(run, medium_dir):
    scores = run.table.to_pandas()
    report = read_report(run.folder / "auc_comparison")
    validation_pdf = scores[scores.split == "validation"]
    for method in ("median", "model"):
        assert_beats_utilization(scores, f"{method}_score", medium_dir)
        auc = pairwise_auc(validation_pdf.defaulted, validation_pdf[f"{method}_score"])
        assert report[f"{method}_auc"][0] == approx(auc)
    assert 0 < scores.imputed.mean() < 1
