"""A production-sized release is scored and explained in bounded memory."""

import resource

import pyarrow as pa
from pytest import approx

from scorewarden.models.release import Release
from scorewarden.operators.attribution import shap_values
from scorewarden.plans import explanation, scoring
from scorewarden.session import run_concurrently
from scorewarden.sources.tables import Tables
from scorewarden.streaming.arrivals import stream_score_applications
from tests.large_release import publish_generated_release
from tests.support import to_pandas


def test_attributions_of_5000_complete_trees_sum_to_log_odds_under_1gb_per_worker(
    spark, small_dir, tmp_path
):
    publish_generated_release(spark, small_dir, tmp_path, trees=5000)
    tables = Tables(spark, small_dir)
    release = Release.current(tables, tmp_path)
    shap_df = shap_values(
        release.with_tree_score(tables.borrowers().limit(40)),
        release.ensemble,
        ["log_odds"],
    )

    def report_peak_memory(batches):
        peak_rss_kb = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        yield pa.record_batch({"kilobytes": [peak_rss_kb for _ in batches]})

    rows = shap_df.collect()
    assert (
        release.ensemble.n_nodes == 5000 * 511
        and len({row.log_odds for row in rows}) == 40
    )
    sums = [release.ensemble.base_value + sum(row.attributions) for row in rows]
    assert sums == approx([row.log_odds for row in rows], abs=1e-9)
    # Python workers are reused round-robin, so run enough tasks to sample them all.
    memory_df = spark.range(100, numPartitions=100).mapInArrow(
        report_peak_memory, "kilobytes long"
    )
    assert max(row.kilobytes for row in memory_df.collect()) < 1 << 20


def test_scoring_reason_and_sensitivity_jobs_agree_on_release_too_large_to_inline(
    spark, small_dir, tmp_path
):
    publish_generated_release(spark, small_dir, tmp_path, trees=40)
    jobs = (
        scoring.score_applications,
        stream_score_applications,
        explanation.high_risk_reasons,
        explanation.reason_code_validation,
        explanation.sensitivity_rank,
    )
    scores, stream_scores, reasons, reason_validation, sensitivity = run_concurrently(
        spark,
        *(
            lambda job=job: to_pandas(job(spark, small_dir, release_dir=tmp_path))
            for job in jobs
        )
    )
    scores = scores.set_index("application_id")
    assert (
        stream_scores.tree_score.tolist()
        == scores.tree_score[stream_scores.application_id].tolist()
    )
    assert (
        set(reasons.application_id)
        == set(scores.query("predicted_default == 1").index)
        != set()
    )
    assert (
        reason_validation.query("place == 1").cited.sum()
        == scores.predicted_default.sum()
    )
    assert len(sensitivity) == 12 and sensitivity.avg_abs_delta.max() > 0
