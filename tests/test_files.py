"""Test CSV ingestion and the CSV evidence files that jobs write."""

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewarden.plans import governance, intake, live
from scorewarden.sources.csv_files import (
    read_evidence,
    read_observations,
    write_evidence,
)
from tests.awkward import DRIFTED, CSV_LINE_CASES
from tests.support import create_df_from_columns, read_report, to_pandas


def test_each_input_line_is_written_to_exactly_one_table(spark, awkward_dir, tmp_path):
    intake.load_borrower_files(spark, awkward_dir, tmp_path)
    result = to_pandas(intake.load_borrower_files(spark, awkward_dir, tmp_path))
    labelled, unlabelled, quarantine = (
        pd.read_parquet(tmp_path / name)
        for name in ("labelled", "unlabelled", "quarantine")
    )
    assert sorted(
        [*labelled.line_id, *unlabelled.line_id, *quarantine.line_id]
    ) == sorted(result.line_id)
    assert labelled.defaulted.notna().all() and unlabelled.defaulted.isna().all()
    rejected = quarantine[quarantine.file_name == "odd.csv"]
    assert set(rejected.raw_line) == {
        line for line, accepted in CSV_LINE_CASES.items() if not accepted
    }
    assert quarantine.reason.notna().all()


def test_reads_columns_by_position_and_fails_on_malformed_files(spark, tmp_path):
    # Synthetic borrowers; the second file is deliberately malformed.
    header = ",label,a,b,c-1,d,e,f,g,h,i,j\n"
    (tmp_path / "good.csv").write_text(header + "1,,0.5,40,0,0.3,NA,5,0,1,0,2\n")
    (tmp_path / "bad.csv").write_text(header + "1,0,high,40,0,0.3,NA,5,0,1,0,2\n")
    (row,) = read_observations(spark, str(tmp_path / "good.csv")).collect()
    assert (row.borrower_id, row.defaulted, row.income, row.dependents) == (
        1,
        None,
        None,
        2,
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_observations(spark, str(tmp_path / "bad.csv")).collect()


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text('ab ,"\\\r\n\t#\x00é') | st.text(),
        min_size=100,
        max_size=100,
    )
)
def test_evidence_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("evidence") / "notes")
    df = create_df_from_columns(spark, id=range(100), middle=texts, last=texts[::-1])
    df = df.selectExpr("id", "string(middle)", "string(last)")
    write_evidence(df, path)
    assert sorted(read_evidence(spark, path, df.schema).collect()) == sorted(
        df.collect()
    )


def test_tiering_writes_one_scorecard_row_per_dimension_and_preserves_findings(
    spark, awkward_dir, tmp_path
):
    tiers_df = governance.risk_tiering_run(spark, awkward_dir, tmp_path)
    scorecard = read_report(tmp_path / "scorecard")
    findings = read_report(tmp_path / "findings")
    assert len(scorecard) == 4 * tiers_df.count()
    assert scorecard[scorecard.model_id == DRIFTED].points.sum() == 80
    assert findings[findings.model_id == DRIFTED].severity.dropna().tolist() == [
        " hIGH ",
        "\tLow",
    ]


def test_rerun_overwrites_only_recomputed_quarters(
    spark, small_dir, awkward_dir, tmp_path
):
    initial_pdf = to_pandas(live.performance_decay(spark, awkward_dir, tmp_path))
    cutoff = pd.Timestamp("2024-01-01", tz="UTC").to_pydatetime()
    rerun_df = live.performance_decay(spark, small_dir, tmp_path, matured_before=cutoff)
    n_retained = (initial_pdf.quarter_start >= cutoff.date()).sum()
    assert (
        len(pd.read_parquet(tmp_path / "performance_decay"))
        == rerun_df.count() + n_retained
        > n_retained
        > 0
    )
