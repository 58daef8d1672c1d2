"""Test the end-to-end assessment and its CLI."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pytest import approx

from scorewarden import cli
from scorewarden.features import DEFAULT_CAPS, INPUTS
from scorewarden.plans.assessment import AssessmentOptions, assess
from scorewarden.plans.monthly import monthly_monitoring_run
from scorewarden.sources.csv_files import BORROWER_COLUMNS
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables
from tests.support import brute_force_ks, pairwise_auc, read_report

FEW_TREES_ARGS = (
    "--champion-trees 2 --champion-segment-starts 1 --folds-trees 1 --folds-segment-starts 1 --regressors-trees 1"
).split()

OPTIONAL_OUTPUTS = {
    "attributions",
    "term_importance",
    "riskiest_borrower",
    "sensitivity_rank",
}
REQUIRED_OUTPUTS = {
    *(
        "feature_profile",
        "cap_audit",
        "class_balance",
        "medians",
        "imputation_report",
        "manifest",
    ),
    *(
        "train",
        "validation",
        "unlabelled",
        "stability_table",
        "models",
        "scores",
        "champion_evidence",
    ),
    *(
        "benchmark_table",
        "fold_scores",
        "cross_validation",
        "roc_curve",
        "pr_curve",
        "ks_curve",
    ),
    *(
        "calibration_curve",
        "confusion_matrix",
        "fairness_table",
        "control_checklist",
        "summary",
    ),
}


def from_command_line(spark, data_dir, output_dir, command):
    """Run a CLI job after seeding the output directory with dummy files that simulate a previous run."""
    for name in ("scores", *OPTIONAL_OUTPUTS):
        Path(output_dir, name).mkdir()
        Path(output_dir, name, "earlier.parquet").touch()
    job, kwargs, _ = cli.parse_args(
        [*command.split(), data_dir, "--output-dir", output_dir, *FEW_TREES_ARGS]
    )
    return job(spark, **kwargs)


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("csv")
    borrowers = pd.read_parquet(
        f"{small_dir}/borrowers.parquet", columns=list(BORROWER_COLUMNS)
    )
    borrowers.to_csv(directory / "labelled.csv", index=False, na_rep="NA")
    borrowers.assign(defaulted=None).to_csv(directory / "unlabelled.csv", index=False)
    return str(directory)


@pytest.mark.job(from_command_line, "medium_dir", command="full_validation_run")
def test_summary_matches_written_outputs(run):
    summary = run.table.to_pandas()
    output_names = {path.name for path in run.folder.iterdir()}
    assert output_names == REQUIRED_OUTPUTS | OPTIONAL_OUTPUTS | {
        "scorecard",
        "findings",
    }
    assert set(read_report(run.folder / "sensitivity_rank").feature) == set(INPUTS)
    assert dict(zip(summary.model_name, summary.trees)) == {
        "baseline": 0,
        "champion": 2,
    }

    splits = dict(list(pd.read_parquet(run.folder / "scores").groupby("split")))
    train = splits["train"]
    validation = splits["validation"]
    inputs = pd.read_parquet(run.folder / "validation")
    assert summary.auc.min() > pairwise_auc(inputs.defaulted, inputs.utilization) + 0.03
    for row in summary.itertuples():
        score_col = f"{row.model_name}_score"
        bands = (validation[score_col] < validation[score_col].median()).groupby(
            validation.band
        )
        approval_rates = bands.mean()[bands.size() >= 30].round(4)
        auc = round(pairwise_auc(validation.defaulted, validation[score_col]), 4)
        assert (row.n_train, row.n_validation, row.auc) == (
            len(train),
            len(validation),
            auc,
        )
        assert row.ks == approx(
            brute_force_ks(validation.defaulted, validation[score_col]), abs=5.1e-5
        )
        assert row.auc_gap == approx(
            pairwise_auc(train.defaulted, train[score_col]) - auc, abs=5.1e-5
        )
        assert row.min_dir == approx(
            approval_rates.min() / approval_rates.max(), abs=5.1e-5
        )
        assert (
            row.drifted_inputs
            == (read_report(run.folder / "stability_table").psi > 0.1).sum()
        )


@pytest.mark.job(
    from_command_line,
    "csv_dir",
    command="assess_csv_files --imputation model --skip-attributions --skip-sensitivity",
)
def test_csv_files_with_model_imputation_and_skipped_steps(run, csv_dir):
    summary = run.table.to_pandas()
    borrowers = pd.read_csv(f"{csv_dir}/labelled.csv")
    assert {
        path.name for path in run.folder.iterdir()
    } == REQUIRED_OUTPUTS | OPTIONAL_OUTPUTS
    assert not list(run.folder.glob("*/earlier.parquet"))
    assert all(pd.read_parquet(run.folder / name).empty for name in OPTIONAL_OUTPUTS)
    manifest = read_report(run.folder / "manifest").iloc[0]
    assert (
        manifest.status == "complete"
        and set(manifest.skipped_outputs.split()) == OPTIONAL_OUTPUTS
    )
    assert json.loads(manifest.options)["champion"]["trees"] == 2
    report = read_report(run.folder / "imputation_report")
    assert report.consistent.all() and set(report.method) == {"model"}
    assert read_report(run.folder / "medians")["median"].isna().all()
    assert set(summary.n_train + summary.n_validation) == {len(borrowers)}
    imputed_income = (
        pd.read_parquet(run.folder / "unlabelled").query("income_missing == 1").income
    )
    assert imputed_income.notna().all() and imputed_income.nunique() > 1
    stages = PipelineModel.load(str(run.folder / "models/baseline")).stages
    assert [type(stage).__name__ for stage in stages].count("GBTRegressionModel") == 2


def test_full_size_preset_sets_per_model_defaults_that_flags_override():
    options = cli.parse_args(
        ["full_validation_run", "in", "--full-size", "--regressors-trees", "7"]
    )[1]["options"]
    hyperparams = [
        (x.trees, x.learning_rate, x.max_depth)
        for x in (options.champion, options.folds, options.regressors)
    ]
    assert (
        hyperparams == [(5000, 0.0018, 8), (1000, 0.05, 8), (7, 0.05, 6)]
        and options.champion.segment_starts == 10
    )
    assert (
        cli.parse_args(["publish_release", "in", "--full-size"])[1]["settings"]
        == options.champion
    )
    assert (
        cli.parse_args(["imputer_validation_run", "in", "--full-size"])[1][
            "regressors"
        ].trees
        == 300
    )


def test_rejects_labelled_rows_with_nulls_in_non_imputed_column(
    spark, small_dir, tmp_path
):
    df = (
        Tables(spark, small_dir)
        .borrowers()
        .withColumn("age", F.expr("nullif(age, 40)"))
    )
    with pytest.raises(ValueError, match="lacks age"):
        assess(df, df, DEFAULT_CAPS, Outputs(spark, str(tmp_path)), AssessmentOptions())


def test_cli_parses_timestamps_as_utc():
    job, kwargs, target = cli.parse_args(
        ["monthly_monitoring_run", "in", "--until", "2024-03-01"]
    )
    assert (job, target) == (monthly_monitoring_run, None)
    until = datetime(2024, 3, 1, tzinfo=UTC)
    assert kwargs == {
        "data_dir": "in",
        "output_dir": None,
        "until": until,
        "batches": 3,
        "release_dir": None,
    }


def test_rejects_unknown_imputation_method():
    with pytest.raises(ValueError, match="imputation"):
        cli.parse_args(["full_validation_run", "in", "--imputation", "mean"])
