"""Streaming jobs that incrementally update monitoring metrics. Late rows are counted in their event-time period.

Jobs that monitor applicants use the release in the input tables, or the latest one published to
``release_dir``. Each release has its own folder in ``output_dir``, so a new release reprocesses the whole stream.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import FEATURES, LABEL
from scorewarden.functions.periods import is_late_arrival, month_start, to_utc_date
from scorewarden.models.release import Release
from scorewarden.operators import monitoring, stability
from scorewarden.operators.cleaning import cap_outliers
from scorewarden.operators.frames import unpivot_features
from scorewarden.operators.outcomes import needs_recalibration
from scorewarden.sources.batches import UpsertTable, merge_by_sum, frozen
from scorewarden.sources.feeds import FILES_PER_BATCH
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import MATURITY_CUTOFF, VALID_SCORE_FILTER, Tables
from scorewarden.streaming.micro_batches import (
    SNAPSHOT_EVERY,
    catch_up,
    aggregate_deduplicated,
)

# Minimum number of decisions in a window before its override rate can be flagged.
MIN_DECISIONS = 30

_MONTH_KEYS = ["month_start"]

# Sum scores as decimals so that retracting a score leaves no floating-point error.
_EXACT_SUM_TYPE = "decimal(38, 24)"


def stream_psi_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    release_dir: str | None = None,
) -> DataFrame:
    """Track monthly feature drift (PSI) per portfolio against baseline bins persisted on the first run."""
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    caps = release.caps
    keys = ("portfolio", "feature")
    outputs = Outputs.of_resumable_job(tables, "stream_psi_alerts", output_dir)
    outputs = release.monitoring_folder(outputs, segments=False)

    def build_baseline() -> DataFrame:
        values = unpivot_features(
            cap_outliers(tables.borrowers(), caps), FEATURES, ["portfolio"]
        )
        return stability.fit_baseline_bins(values, keys).table

    bins = frozen(
        outputs,
        "baseline",
        f"portfolio string, {stability.BASELINE_SCHEMA}",
        build_baseline,
    )
    baseline = stability.Baseline(bins, keys)

    def aggregate_batch(df: DataFrame) -> DataFrame:
        values = unpivot_features(
            cap_outliers(_add_month_start(df), caps),
            FEATURES,
            ["portfolio", *_MONTH_KEYS],
        )
        return stability.bin_counts(values, baseline, _MONTH_KEYS)

    stream = _read_application_stream(tables, files_per_batch, "portfolio")
    counts = aggregate_deduplicated(
        stream,
        outputs,
        "application_id",
        aggregate_batch,
        "bin_counts",
        [*_MONTH_KEYS, *keys, "bin_no"],
    )
    return stability.psi(counts, baseline, _MONTH_KEYS, how="inner").select(
        "portfolio", *_MONTH_KEYS, "feature", "psi", stability.monitoring_status()
    )


def stream_daily_data_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    release_dir: str | None = None,
) -> DataFrame:
    """Count missing values, capped values and late arrivals per day and feature to detect feed outages early."""
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    outputs = Outputs.of_resumable_job(tables, "stream_daily_data_quality", output_dir)
    outputs = release.monitoring_folder(outputs, segments=False)
    group_columns = {
        "applied_on": to_utc_date("applied_at"),
        "late": is_late_arrival("applied_at", "received_at"),
    }

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return monitoring.quality_counts(
            df.withColumns(group_columns), FEATURES, release.caps, list(group_columns)
        )

    stream = _read_application_stream(tables, files_per_batch, "received_at")
    counts = aggregate_deduplicated(
        stream,
        outputs,
        "application_id",
        aggregate_batch,
        "daily_counts",
        [*group_columns, "feature"],
    )
    counts = counts.selectExpr(
        "applied_on",
        "feature",
        "n",
        "IF(late, n, 0) AS late_rows",
        "missing_n",
        "cap_hits",
    )
    return merge_by_sum("applied_on", "feature")(counts)


def stream_segment_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    release_dir: str | None = None,
) -> DataFrame:
    """Track the monthly segment mix and alert when a segment's share is at least double or at most half its baseline."""
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    outputs = release.monitoring_folder(
        Outputs.of_resumable_job(tables, "stream_segment_mix", output_dir)
    )

    def build_baseline() -> DataFrame:
        return monitoring.segment_counts(release.segmented(tables.borrowers()))

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return monitoring.segment_counts(
            release.segmented(_add_month_start(df)), _MONTH_KEYS
        )

    baseline = frozen(
        outputs, "baseline", monitoring.SEGMENT_COUNT_SCHEMA, build_baseline
    )
    stream = _read_application_stream(tables, files_per_batch)
    counts = aggregate_deduplicated(
        stream,
        outputs,
        "application_id",
        aggregate_batch,
        "segment_counts",
        [*_MONTH_KEYS, "segment_id"],
    )
    return monitoring.compute_segment_drift(
        counts, baseline, release.centres, _MONTH_KEYS
    ).selectExpr(
        *_MONTH_KEYS, "segment_id", "n", "share_ratio", "status <> 'steady' AS alert"
    )


def stream_override_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    limit: float = 0.08,
) -> DataFrame:
    """Track each model's override rate over four-week sliding windows that start every Monday."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_resumable_job(tables, "stream_override_rate", output_dir)
    keys = ["model_id", "window_start"]

    def aggregate_batch(decisions: DataFrame) -> DataFrame:
        # Windows are aligned to the Unix epoch, a Thursday, so offset by four days to start on Monday.
        sliding_window = F.window(
            "decided_at", "28 days", slideDuration="7 days", startTime="4 days"
        )
        windowed = decisions.withColumn("weeks", sliding_window)
        return monitoring.count_overrides(
            windowed.withColumn("window_start", to_utc_date("weeks.start")), keys
        )

    stream = tables.stream("credit_decisions", files_per_batch).drop(
        "application_id", "note"
    )
    return (
        aggregate_deduplicated(
            stream, outputs, "decision_id", aggregate_batch, "window_counts", keys
        )
        .selectExpr(*keys, "n", "to_approve + to_decline AS overrides")
        .withColumn("override_rate", F.expr("overrides / n"))
        .withColumn(
            "unusual", (F.col("n") >= MIN_DECISIONS) & (F.col("override_rate") > limit)
        )
    )


def stream_actual_vs_predicted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    matured_before: datetime = MATURITY_CUTOFF,
) -> DataFrame:
    """Match scores to outcomes that arrive years later and incrementally update monthly default rates.

    Either side may arrive first. The state store holds each application's events with their batch timestamps.
    For every application in a batch, its previous contribution to ``monthly_figures`` is retracted and its
    current contribution is added, which also handles duplicates, corrections and withdrawals.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_resumable_job(tables, "stream_actual_vs_predicted", output_dir)
    keys = ["model_id", *_MONTH_KEYS]
    schema = f"model_id bigint, month_start date, n bigint, defaulters bigint, score_sum {_EXACT_SUM_TYPE}"
    monthly_metrics = UpsertTable(
        outputs, "monthly_figures", schema, merge_by_sum(*keys), SNAPSHOT_EVERY
    )

    scores = (
        tables.stream("score_log", files_per_batch)
        .filter(F.expr(VALID_SCORE_FILTER) & (F.col("scored_at") < matured_before))
        .withColumn("month_start", month_start("scored_at"))
        .select("application_id", F.struct(*keys, "score").alias("scored"))
    )
    reports = tables.stream("outcome_reports", files_per_batch)
    reports = reports.select(
        "application_id", F.struct("reported_at", "report_id", LABEL).alias("reported")
    )
    # In a stream this is the batch timestamp, which Spark checkpoints, so a replayed batch gets the same value.
    batch_time = F.current_timestamp().alias("batch_time")
    events = scores.unionByName(reports, allowMissingColumns=True).select(
        "*", batch_time
    )
    state = events.groupBy("application_id").agg(
        F.expr("collect_set((scored, reported, batch_time)) AS facts")
    )
    catch_up(
        _compute_monthly_deltas(state.select("facts", batch_time)),
        outputs,
        lambda df, batch_id: monthly_metrics.upsert(batch_id, df),
    )
    recalibrate = needs_recalibration(F.col("predicted_rate"), F.expr("defaulters / n"))
    return (
        monthly_metrics.read()
        .filter("n > 0")
        .selectExpr(*keys, "n", "defaulters", "double(score_sum) / n AS predicted_rate")
        .withColumn("recalibrate", recalibrate)
    )


def _compute_monthly_deltas(state: DataFrame) -> DataFrame:
    """Return signed monthly deltas that add each application's current labelled scores and retract its previous ones."""
    previous_events = "filter(facts, fact -> fact.batch_time <> batch_time)"
    return (
        state.selectExpr(
            f"stack(2, 1L, facts, -1L, {previous_events}) AS (sign, facts)"
        )
        .selectExpr(
            "sign",
            f"array_max(facts.reported).{LABEL}",
            "inline(array_distinct(array_compact(facts.scored)))",
        )
        .toDF("sign", LABEL, "model_id", *_MONTH_KEYS, "score")
        .filter(F.col(LABEL).isNotNull())
        .selectExpr(
            "model_id",
            *_MONTH_KEYS,
            "sign AS n",
            f"sign * {LABEL} AS defaulters",
            f"CAST(sign * score AS {_EXACT_SUM_TYPE}) AS score_sum",
        )
    )


def _read_application_stream(
    tables: Tables, files_per_batch: int, *columns: str
) -> DataFrame:
    return tables.stream("applications", files_per_batch).select(
        "application_id", "applied_at", *FEATURES, *columns
    )


def _add_month_start(applications: DataFrame) -> DataFrame:
    return applications.withColumn("month_start", month_start("applied_at"))
