"""Incremental monthly monitoring job that processes only the data received since its last run."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import FEATURES
from scorewarden.functions.periods import month_start
from scorewarden.models.release import Release
from scorewarden.operators import monitoring, stability
from scorewarden.operators.cleaning import cap_outliers
from scorewarden.operators.frames import checkpoint, latest, unpivot_features
from scorewarden.session import run_concurrently
from scorewarden.sources.batches import UpsertTable, merge_by_sum, frozen
from scorewarden.sources.feeds import iter_pending_batches
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables
from scorewarden.streaming.micro_batches import (
    create_day_indexed_table,
    filter_unseen_rows,
)

_MONTH_KEYS = ["month_start"]

_HISTORY_SCHEMA = """
    month_start date, n bigint, max_psi double, worst_feature string, quality_alerts int,
    segment_alerts int, next_step string"""
_FEATURE_EVIDENCE_SCHEMA = """
    month_start date, feature string, n bigint, psi double, status string, missing_rate double,
    cap_rate double, base_missing_rate double, base_cap_rate double, alert boolean"""
_SEGMENT_EVIDENCE_SCHEMA = """
    month_start date, segment_id bigint, n bigint, share double, base_share double, status string,
    membership_psi double"""


def monthly_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime | None = None,
    batches: int = 3,
    release_dir: str | None = None,
) -> DataFrame:
    """Maintain a monthly history of drift, data quality and segment shifts, with recommended actions.

    Ingests the files not consumed by earlier runs in ``output_dir``, in ``batches`` steps, counting each
    application once. Rows received after ``until`` are deferred to a later run. Each release has its own
    subdirectory, so a new release starts from its own baseline and reprocesses all files.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_resumable_job(tables, "monthly_monitoring_run", output_dir)
    monitor = MonthlyMonitor.caught_up(
        tables, Release.current(tables, release_dir), outputs, until, batches
    )
    return monitor.history.read().drop("revision")


class MonthlyMonitor:
    """Persistent state of the monthly monitoring job.

    The borrower baseline is frozen on the first run. Each batch updates three count tables, then
    upserts the evidence and history for the affected months. The history is written last, so a batch
    interrupted before that write is retried with the same batch ID.
    """

    def __init__(self, borrowers: DataFrame, release: Release, outputs: Outputs):
        self._spark = outputs.spark
        self._release = release
        self._seen = create_day_indexed_table(
            outputs, "seen", "application_id bigint", "application_id", "applied_at"
        )
        self._freeze_baseline(borrowers, outputs)

        def create_count_table(name: str, schema: str, *keys: str) -> UpsertTable:
            return UpsertTable(
                outputs,
                name,
                f"month_start date, {schema}",
                merge_by_sum(*_MONTH_KEYS, *keys),
            )

        def create_report_table(name: str, schema: str, *keys: str) -> UpsertTable:
            keep_latest_revision = partial(
                latest, by=[*_MONTH_KEYS, *keys], order=["revision"]
            )
            return UpsertTable(
                outputs, name, f"{schema}, revision bigint", keep_latest_revision
            )

        self._bins = create_count_table(
            "bin_counts", stability.BIN_COUNT_SCHEMA, "feature", "bin_no"
        )
        self._quality = create_count_table(
            "quality_counts", monitoring.QUALITY_COUNT_SCHEMA, "feature"
        )
        self._segments = create_count_table(
            "segment_counts", monitoring.SEGMENT_COUNT_SCHEMA, "segment_id"
        )
        self.feature_evidence = create_report_table(
            "feature_evidence", _FEATURE_EVIDENCE_SCHEMA, "feature"
        )
        self.segment_evidence = create_report_table(
            "segment_evidence", _SEGMENT_EVIDENCE_SCHEMA, "segment_id"
        )
        self.history = create_report_table("history", _HISTORY_SCHEMA)

    @classmethod
    def caught_up(
        cls,
        tables: Tables,
        release: Release,
        outputs: Outputs,
        until: datetime | None = None,
        batches: int = 1,
    ) -> "MonthlyMonitor":
        """Return the release's monitor after ingesting its pending applications."""
        outputs = release.monitoring_folder(outputs)
        monitor = cls(tables.borrowers(), release, outputs)
        for applications in iter_pending_batches(
            tables, "applications", outputs, until, batches
        ):
            monitor.take_in(
                applications.select("application_id", "applied_at", *FEATURES)
            )
        return monitor

    def take_in(self, applications: DataFrame) -> None:
        """Ingest previously unseen applications as the next batch and update the affected months."""
        batch_id = self.history.next_batch()
        new_rows = filter_unseen_rows(applications, batch_id, self._seen)
        new_rows = checkpoint(
            new_rows.withColumn("month_start", month_start("applied_at"))
        )
        features, segments, _ = run_concurrently(
            self._spark,
            lambda: self._revise(
                self.feature_evidence,
                batch_id,
                self._add_features(batch_id, new_rows),
                new_rows,
            ),
            lambda: self._revise(
                self.segment_evidence,
                batch_id,
                self._add_segments(batch_id, new_rows),
                new_rows,
            ),
            lambda: self._seen.append(batch_id, new_rows),
        )
        actions = monitoring.recommend_period_actions(
            features, segments, self._release.inputs, _MONTH_KEYS
        )
        self.history.upsert(batch_id, _add_revision(actions, batch_id))

    def _freeze_baseline(self, borrowers: DataFrame, outputs: Outputs) -> None:
        def fit_bins() -> DataFrame:
            values = unpivot_features(
                cap_outliers(borrowers, self._release.caps), FEATURES
            )
            return stability.fit_baseline_bins(values, ["feature"]).table

        def compute_quality_counts() -> DataFrame:
            return monitoring.quality_counts(borrowers, FEATURES, self._release.caps)

        def compute_segment_counts() -> DataFrame:
            return monitoring.segment_counts(self._release.segmented(borrowers))

        bin_edges, self._base_quality, self._base_segments = run_concurrently(
            self._spark,
            partial(
                frozen, outputs, "baseline/bins", stability.BASELINE_SCHEMA, fit_bins
            ),
            partial(
                frozen,
                outputs,
                "baseline/quality",
                monitoring.QUALITY_COUNT_SCHEMA,
                compute_quality_counts,
            ),
            partial(
                frozen,
                outputs,
                "baseline/segments",
                monitoring.SEGMENT_COUNT_SCHEMA,
                compute_segment_counts,
            ),
        )
        self._base_bins = stability.Baseline(bin_edges, ("feature",))

    def _add_features(self, batch_id: int, new_rows: DataFrame) -> DataFrame:
        """Merge the batch into the bin and quality counts, and return feature drift and quality for all months."""
        caps = self._release.caps
        values = unpivot_features(cap_outliers(new_rows, caps), FEATURES, _MONTH_KEYS)
        quality_counts = monitoring.quality_counts(
            new_rows, FEATURES, caps, _MONTH_KEYS
        )
        run_concurrently(
            self._spark,
            lambda: self._bins.upsert(
                batch_id, stability.bin_counts(values, self._base_bins, _MONTH_KEYS)
            ),
            lambda: self._quality.upsert(batch_id, quality_counts),
        )
        drift = stability.psi(self._bins.read(), self._base_bins, _MONTH_KEYS)
        drift = drift.select(
            *_MONTH_KEYS, "feature", "psi", stability.monitoring_status()
        )
        quality_rates = monitoring.data_quality(
            self._quality.read(), self._base_quality, _MONTH_KEYS
        )
        return drift.join(quality_rates, [*_MONTH_KEYS, "feature"])

    def _add_segments(self, batch_id: int, new_rows: DataFrame) -> DataFrame:
        """Merge the batch into the segment counts, and return segment drift for all months."""
        self._segments.upsert(
            batch_id,
            monitoring.segment_counts(self._release.segmented(new_rows), _MONTH_KEYS),
        )
        counts = self._segments.read()
        return monitoring.compute_segment_drift(
            counts, self._base_segments, self._release.centres, _MONTH_KEYS
        )

    @staticmethod
    def _revise(
        table: UpsertTable, batch_id: int, evidence: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        """Upsert and return the evidence for the months present in ``new_rows``."""
        updates = checkpoint(
            evidence.join(new_rows.select(*_MONTH_KEYS).distinct(), _MONTH_KEYS)
        )
        table.upsert(batch_id, _add_revision(updates, batch_id))
        return updates


def _add_revision(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("revision", F.lit(batch_id).cast("long"))
