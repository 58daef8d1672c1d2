"""Tests that incremental jobs recover from crashes and match batch results for any arrival order or batching."""

import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from scorewarden.plans import intake, intake_sql, live, monthly, monthly_sql
from scorewarden.sources import feeds
from scorewarden.sources.batches import (
    AppendTable,
    IndexedTable,
    UpsertTable,
    merge_by_sum,
    frozen,
)
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables
from scorewarden.streaming import (
    arrivals,
    arrivals_sql,
    micro_batches,
    monitors,
    monitors_sql,
)
from tests.support import assert_same_rows, create_df_from_columns, run_sql

FEEDS = (
    "applications",
    "borrower_files",
    "credit_decisions",
    "outcome_reports",
    "score_log",
)

STREAMS = {
    arrivals.stream_file_intake: arrivals_sql.FILE_COUNTS,
    arrivals.stream_score_applications: arrivals_sql.SCORED_APPLICATIONS,
    monitors.stream_psi_alerts: monitors_sql.PSI_ALERTS,
    monitors.stream_daily_data_quality: monitors_sql.DAILY_DATA_QUALITY,
    monitors.stream_segment_mix: monitors_sql.SEGMENT_MIX,
    monitors.stream_override_rate: monitors_sql.SLIDING_OVERRIDE_RATE,
    monitors.stream_actual_vs_predicted: monitors_sql.MONTHLY_ACTUAL_VS_PREDICTED,
}
LAST_WRITTEN_TABLE = {
    arrivals.stream_score_applications: "scores",
    arrivals.stream_file_intake: "file_tallies",
}


class Crash(Exception):
    pass


def write_feed_increment(source_dir: str, target_dir: Path, increment: int) -> None:
    """Write one third of each feed's unordered rows to a new file, and copy the other tables in full."""
    target_dir.mkdir(exist_ok=True)
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem in FEEDS:
            (target_dir / path.name).mkdir(exist_ok=True)
            pq.write_table(
                pq.read_table(path)[increment::3],
                target_dir / path.name / f"{increment}.parquet",
            )
        else:
            shutil.copyfile(path, target_dir / path.name)


def crash_after_write(patch, table_name: str = "") -> None:
    """Patch ``append`` to raise ``Crash`` after a successful write to a path containing ``table_name``."""
    original_append = AppendTable.append

    def append_and_crash(self, batch_id, df):
        result = original_append(self, batch_id, df)
        if table_name in self.path:
            raise Crash
        return result

    patch.setattr(AppendTable, "append", append_and_crash)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_after_mid_batch_crash(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    data_dir = tmp_path / "data"
    state_dir = tmp_path / "state"
    write_feed_increment(awkward_dir, data_dir, 0)
    job(spark, data_dir, state_dir)
    write_feed_increment(awkward_dir, data_dir, 1)
    write_feed_increment(awkward_dir, data_dir, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        crash_after_write(patch, LAST_WRITTEN_TABLE.get(job, "changes"))
        job(spark, data_dir, state_dir)
    assert_same_rows(
        job(spark, data_dir, state_dir).toArrow(), run_sql(STREAMS[job], awkward_dir)
    )


def test_stream_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        monitors.stream_override_rate(spark, tmp_path)


def test_monthly_run_resumes_with_different_batch_sizes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    cutoff = datetime(2024, 1, 1, tzinfo=UTC)
    initial_df = monthly.monthly_monitoring_run(
        spark, awkward_dir, tmp_path, cutoff, batches=1
    )
    assert max(row.month_start for row in initial_df.collect()).year == 2023
    with monkeypatch.context() as patch, pytest.raises(Crash):
        crash_after_write(patch, "bin_counts")
        monthly.monthly_monitoring_run(spark, awkward_dir, tmp_path, batches=2)
    history_df = monthly.monthly_monitoring_run(spark, awkward_dir, tmp_path, batches=1)
    assert_same_rows(
        history_df.toArrow(), run_sql(monthly_sql.MONITORING_HISTORY, awkward_dir)
    )


def test_labels_are_independent_of_report_batching(spark, awkward_dir, tmp_path):
    intake.merge_outcome_reports(
        spark, awkward_dir, tmp_path, datetime(2025, 1, 1, tzinfo=UTC), 5
    )
    for _ in range(2):
        labels_df = intake.merge_outcome_reports(
            spark, awkward_dir, tmp_path, batches=5
        )
        assert_same_rows(
            labels_df.toArrow(), run_sql(intake_sql.CURRENT_REPORTS, awkward_dir)
        )


@pytest.mark.parametrize(
    ("job", "feed", "crash_at", "statement"),
    [
        (
            intake.merge_outcome_reports,
            "outcome_reports",
            "labels",
            intake_sql.CURRENT_REPORTS,
        ),
        (
            monthly.monthly_monitoring_run,
            "applications",
            "history",
            monthly_sql.MONITORING_HISTORY,
        ),
    ],
    ids=["labels", "monthly"],
)
def test_out_of_order_files_cause_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job, feed, crash_at, statement
):
    data_dir = tmp_path / "data dir"
    state_dir = tmp_path / "state"
    write_feed_increment(awkward_dir, data_dir, 2)
    job(spark, data_dir, state_dir, batches=1)

    # Redeliver the latest row along with a new row that has the same received_at timestamp.
    ingested = pq.read_table(data_dir / f"{feed}.parquet")
    latest = max(ingested.to_pylist(), key=lambda row: row["received_at"])
    tied = {**latest, "application_id": 10**12, "report_id": 10**12}
    pq.write_table(
        pa.Table.from_pylist([latest, tied], ingested.schema),
        data_dir / f"{feed}.parquet/tie.parquet",
    )
    write_feed_increment(awkward_dir, data_dir, 0)
    with monkeypatch.context() as patch, pytest.raises(Crash):
        crash_after_write(patch, crash_at)
        job(spark, data_dir, state_dir, batches=1)
    write_feed_increment(awkward_dir, data_dir, 1)
    assert_same_rows(
        job(spark, data_dir, state_dir, batches=1).toArrow(),
        run_sql(statement, data_dir),
    )


def test_file_is_reread_only_if_partially_processed_or_rewritten(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "FILES_PER_BATCH", 1)
    tables = Tables(spark, tmp_path)
    outputs = Outputs(spark, str(tmp_path / "state"))
    reports = pq.read_table(f"{small_dir}/outcome_reports.parquet").sort_by(
        "received_at"
    )
    (feed_dir := tmp_path / "outcome_reports.parquet").mkdir()
    pq.write_table(reports[:5], feed_dir / "early.parquet")
    pq.write_table(reports.take([0, len(reports) - 1]), feed_dir / "mixed.parquet")

    def count_rows_read(until=None):
        return sum(
            df.count()
            for df in feeds.iter_pending_batches(
                tables, "outcome_reports", outputs, until, 2
            )
        )

    assert [
        count_rows_read(reports["received_at"][4].as_py()),
        count_rows_read(),
        count_rows_read(),
    ] == [6, 2, 0]
    pq.write_table(reports[:7], feed_dir / "early.parquet")
    assert count_rows_read() == 7


def test_monitor_matches_batch_result_after_100_batches_with_restart_and_late_data(
    spark, small_dir, tmp_path, monkeypatch
):
    shutil.copyfile(
        f"{small_dir}/feature_specs.parquet", tmp_path / "feature_specs.parquet"
    )
    (feed_dir := tmp_path / "applications.parquet").mkdir()
    applications = pq.read_table(f"{small_dir}/applications.parquet")
    indices_by_file = np.array_split(
        np.random.default_rng(0).permutation(len(applications)), 100
    )
    progress_reports = []
    list_calls = []
    catch_up = micro_batches.catch_up
    newest_first = AppendTable.newest_first
    monkeypatch.setattr(
        micro_batches,
        "catch_up",
        lambda *args: progress_reports.extend(catch_up(*args)),
    )
    monkeypatch.setattr(
        AppendTable,
        "newest_first",
        lambda *args: list_calls.append(args) or newest_first(*args),
    )

    def write_files_and_run(file_numbers):
        for file_number in file_numbers:
            indices_with_duplicate = [
                *indices_by_file[file_number],
                indices_by_file[0][0],
            ]
            pq.write_table(
                applications.take(indices_with_duplicate),
                feed_dir / f"{file_number:03}.parquet",
            )
        return monitors.stream_daily_data_quality(
            session, tmp_path, tmp_path / "state", files_per_batch=1
        )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    write_files_and_run(range(60))
    late_row = {
        **applications.to_pylist()[0],
        "application_id": -1,
        "applied_at": datetime(1999, 1, 1, tzinfo=UTC),
    }
    pq.write_table(
        pa.Table.from_pylist([late_row], applications.schema), feed_dir / "late.parquet"
    )
    actual = write_files_and_run(range(60, 100)).toArrow()
    assert_same_rows(actual, run_sql(monitors_sql.DAILY_DATA_QUALITY, tmp_path))
    assert date(1999, 1, 1) in actual["applied_on"].to_pylist()

    # State updates are bounded by each batch's input row count, and the history is not listed on every batch.
    assert len(progress_reports) == 101 and len(list_calls) < 10
    for progress in progress_reports:
        assert [
            op.numRowsUpdated <= progress.numInputRows for op in progress.stateOperators
        ] == [True, True]
    bytes_written = [
        sum(op.customMetrics["rocksdbTotalBytesWritten"] for op in p.stateOperators)
        for p in progress_reports
    ]
    assert 0 < sum(bytes_written[-10:]) < 1.5 * sum(bytes_written[5:15])


def test_late_decisions_are_deduplicated_and_update_earlier_windows(spark, tmp_path):
    (feed_dir := tmp_path / "credit_decisions.parquet").mkdir()
    start = datetime(2024, 1, 1, tzinfo=UTC)

    def write_decisions(name, decisions):
        ids, days = zip(*decisions)
        pdf = pd.DataFrame(
            {"decision_id": ids, "decided_at": [start + timedelta(day) for day in days]}
        )
        pdf = pdf.assign(model_id=1, model_decision="approve", final_decision="approve")
        pdf.to_parquet(feed_dir / f"{name}.parquet", coerce_timestamps="us")

    for day in range(20):
        write_decisions(f"{day:02}", [(10 * day + k, day) for k in range(10)])
    monitors.stream_override_rate(
        spark, tmp_path, tmp_path / "state", files_per_batch=1
    )
    write_decisions("late", [(1000, 19), (1001, 0), (3, 0)])
    windows_df = monitors.stream_override_rate(
        spark, tmp_path, tmp_path / "state"
    ).orderBy("window_start")
    assert [row.n for row in windows_df.collect()] == [71, 141, 202, 202, 131, 61]


def test_deduplication_reads_only_batches_with_matching_days(
    spark, tmp_path, monkeypatch
):
    seen = micro_batches.create_day_indexed_table(
        Outputs(spark, str(tmp_path)), "seen", "key bigint", "key", "happened_at"
    )

    def create_events(keys, days):
        return create_df_from_columns(
            spark,
            key=keys,
            happened_at=[datetime(2024, 1, 1 + day, tzinfo=UTC) for day in days],
        )

    for day in range(20):
        seen.append(day, create_events(range(10 * day, 10 * day + 10), [day] * 10))

    read_batch_ids = []
    matched_dfs = []
    read_batches = AppendTable.read_batches
    matching = IndexedTable.matching

    def spy_read_batches(table, batch_ids):
        read_batch_ids.extend(batch_ids if table.path.endswith("seen") else ())
        return read_batches(table, batch_ids)

    def spy_matching(*args, **kwargs):
        matched_dfs.append(matching(*args, **kwargs))
        return matched_dfs[-1]

    monkeypatch.setattr(AppendTable, "read_batches", spy_read_batches)
    monkeypatch.setattr(IndexedTable, "matching", spy_matching)
    unseen_df = micro_batches.filter_unseen_rows(
        create_events([1000, 1001, 3], [19, 0, 0]), 20, seen
    )
    assert sorted(row.key for row in unseen_df.collect()) == [1000, 1001]
    assert len([batch_id for batch_id in read_batch_ids if batch_id < 20]) == 2
    assert [df.collect() for df in matched_dfs] == [[(3,)]]


def test_quarter_with_withdrawn_labels_is_deleted_from_history(
    spark, small_dir, tmp_path
):
    data_dir = shutil.copytree(
        small_dir, tmp_path / "data", copy_function=shutil.copyfile
    )
    initial_quarters = {
        row.quarter_start
        for row in live.performance_decay(spark, data_dir, tmp_path).collect()
    }
    scores, reports = (
        pd.read_parquet(data_dir / f"{name}.parquet")
        for name in ("score_log", "outcome_reports")
    )
    is_withdrawn = reports.application_id.isin(
        scores.application_id[scores.scored_at < "2023-04-01T00:00Z"]
    )
    reports.assign(
        defaulted=reports.defaulted.mask(is_withdrawn).astype("Int32")
    ).to_parquet(data_dir / "outcome_reports.parquet")
    result_df = live.performance_decay(spark, data_dir, tmp_path)
    stored_df = live.decay_history(Outputs(spark, str(tmp_path))).read()
    assert {row.quarter_start for row in stored_df.collect()} == initial_quarters - {
        min(initial_quarters)
    }
    assert stored_df.count() == result_df.count()


def test_partial_overwrite_is_atomic_and_retry_preserves_later_quarters(
    spark, small_dir, tmp_path, monkeypatch
):
    history = live.decay_history(Outputs(spark, str(tmp_path)))
    original_append = AppendTable.append
    initial_df = live.performance_decay(spark, small_dir, tmp_path)
    corrected_df = initial_df.where("quarter_start = '2023-04-01'").withColumn(
        "n", F.col("n") + 1
    )
    monkeypatch.setattr(live, "quarterly_decay", lambda *_: corrected_df)

    def overwrite_first_half_year():
        live.performance_decay(
            spark, small_dir, tmp_path, matured_before=datetime(2023, 7, 1, tzinfo=UTC)
        )

    def fail_while_writing(table, batch_id, df):
        return original_append(
            table,
            batch_id,
            df.withColumn("n", F.expr("IF(n > 0, raise_error('stopped'), n)")),
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(AppendTable, "append", fail_while_writing)
        overwrite_first_half_year()
    assert_same_rows(history.read().toArrow(), initial_df.toArrow())
    overwrite_first_half_year()
    assert_same_rows(
        history.read().toArrow(),
        corrected_df.union(initial_df.where("quarter_start > '2023-06-30'")).toArrow(),
    )


def test_upsert_is_idempotent(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    table = UpsertTable(
        outputs, "counts", "key string, n bigint", merge_by_sum("key"), snapshot_every=2
    )
    assert table.read().collect() == [] and table.last_batch() is None
    for batch_id in (1, 1, 2, 2, 3, 3):
        table.upsert(
            batch_id,
            create_df_from_columns(spark, key=["all", str(batch_id)], n=[batch_id, 1]),
        )
    assert dict(table.read().collect()) == {"all": 6, "1": 1, "2": 1, "3": 1}
    assert dict(table.read(before=2).collect()) == {"all": 1, "1": 1}


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = AppendTable(Outputs(spark, str(tmp_path)), "rows", "x bigint")
    table.append(0, create_df_from_columns(spark, x=[1]))
    (tmp_path / "rows/batch=1").mkdir()
    pd.DataFrame({"x": [2]}).to_parquet(tmp_path / "rows/batch=1/part-0.parquet")
    assert table.batches() == [0] and table.read().collect() == [(1,)]


def test_frozen_table_is_computed_only_once(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    frozen(
        outputs, "baseline", "x bigint", lambda: create_df_from_columns(spark, x=[1])
    )
    reloaded_df = frozen(
        outputs, "baseline", "x bigint", lambda: create_df_from_columns(spark, x=[2])
    )
    assert reloaded_df.collect() == [(1,)]
