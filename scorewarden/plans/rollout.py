"""Job that monitors a newly published release alongside the release it replaces."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import FEATURES
from scorewarden.functions.numeric import lookup
from scorewarden.models.champion import ChampionSettings
from scorewarden.models.release import Release
from scorewarden.operators.frames import union_all, add_derived_columns
from scorewarden.plans.monthly import MonthlyMonitor
from scorewarden.plans.publishing import publish_release
from scorewarden.session import run_concurrently
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables


def monitor_new_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
    settings: ChampionSettings = ChampionSettings(),
) -> DataFrame:
    """Monitor applications under both the stored release and a new one, and count changed decisions.

    The new release is the latest one published in ``release_dir``. If ``release_dir`` is omitted, a release
    is first trained and written to ``published``. Each release keeps its own baseline, counts and history in
    the directories used by ``monthly_monitoring_run``, so either job can resume from the other's state. The
    ``decision_changes`` table counts each month's applications by segment and predicted default under both
    releases.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_resumable_job(tables, "monitor_new_release", output_dir)
    if release_dir is None:
        release_dir = outputs.path("published")
        publish_release(spark, data_dir, release_dir, settings)
    releases = {"stored": Release(tables), "new": Release.current(tables, release_dir)}

    # Releases that differ only in their trees share a monitor.
    monitoring_dirs = {
        name: release.monitoring_folder(outputs).folder
        for name, release in releases.items()
    }
    releases_by_dir = dict(zip(monitoring_dirs.values(), releases.values()))
    decision_changes, *monitors = run_concurrently(
        spark,
        lambda: outputs.table(
            "decision_changes", _count_decision_changes(tables, releases)
        ),
        *(
            partial(MonthlyMonitor.caught_up, tables, release, outputs)
            for release in releases_by_dir.values()
        ),
    )
    monitors = dict(zip(releases_by_dir, monitors))
    return union_all(
        _build_report(
            name, releases[name], monitors[monitoring_dirs[name]], decision_changes
        )
        for name in releases
    )


def _count_decision_changes(
    tables: Tables, releases: Mapping[str, Release]
) -> DataFrame:
    df = tables.monthly_applications(*FEATURES)
    for name, release in releases.items():
        df = add_derived_columns(
            df,
            release.with_tree_score,
            **{name: F.struct("segment_id", "predicted_default")},
        )
    return df.groupBy("month_start", *releases).agg(F.count("*").alias("n"))


def _build_report(
    release_name: str,
    release: Release,
    monitor: MonthlyMonitor,
    decision_changes: DataFrame,
) -> DataFrame:
    decision_counts = decision_changes.groupBy(
        "month_start", F.col(release_name)["segment_id"].alias("segment_id")
    ).agg(
        F.expr(f"sum(n * {release_name}.predicted_default) AS predicted_defaults"),
        F.expr(
            "sum(IF(stored.predicted_default = new.predicted_default, 0, n)) AS flipped"
        ),
    )
    segment_numbers = {
        segment: number
        for number, segment in enumerate(sorted(release.centres), start=1)
    }
    return (
        monitor.segment_evidence.read()
        .join(monitor.history.read().drop("n"), "month_start")
        .join(decision_counts, ["month_start", "segment_id"], "left")
        .withColumns(
            {
                "release_name": F.lit(release_name),
                "segment_no": lookup("segment_id", segment_numbers),
            }
        )
        .fillna(0, ["predicted_defaults", "flipped"])
        .select(
            *(
                "release_name",
                "month_start",
                "segment_no",
                "n",
                "base_share",
                "status",
                "membership_psi",
            ),
            *(
                "max_psi",
                "quality_alerts",
                "next_step",
                "predicted_defaults",
                "flipped",
            ),
        )
    )
