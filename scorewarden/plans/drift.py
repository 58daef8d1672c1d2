"""Jobs that measure population drift relative to a model's development sample.

Applicant monitoring jobs load the release from the input tables, or the latest one published in ``release_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import CONTINUOUS, FEATURES, IMPUTED, INPUTS
from scorewarden.functions.numeric import round_half_even
from scorewarden.functions.periods import month_start
from scorewarden.models.imputers import compute_capped_medians, build_constant_imputer
from scorewarden.models.release import Release
from scorewarden.operators import monitoring, slices, stability
from scorewarden.operators.cleaning import (
    assign_bands,
    cap_outliers,
    add_missing_indicators,
)
from scorewarden.operators.frames import checkpoint, unpivot_features
from scorewarden.session import run_concurrently
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables

_MONTH_KEYS = ["month_start"]


def quantile_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exact decile ``edges`` of each portfolio's capped features as a monitoring baseline."""
    tables = Tables(spark, data_dir)
    capped = cap_outliers(tables.borrowers(), Release(tables).caps)
    values = unpivot_features(capped, FEATURES, ["portfolio"])
    edges = stability.quantile_edges(
        stability.fit_baseline_bins(values, ["portfolio", "feature"])
    )
    return Outputs.of_job(tables, "quantile_edges", output_dir).table("edges", edges)


def psi_bin_shares(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compare the share of borrowers and applicants in each PSI bin."""
    borrowers, applicants = _load_capped_populations(
        Tables(spark, data_dir), release_dir
    )
    baseline = stability.fit_baseline_bins(
        unpivot_features(borrowers, FEATURES), ["feature"]
    )
    counts = stability.bin_counts(unpivot_features(applicants, FEATURES), baseline)
    return stability.compute_bin_shares(counts, baseline, how="full")


def psi_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the PSI of every input between each model's train and validation samples."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "psi_report", output_dir)
    return write_stability_table(outputs, compute_sample_stability(tables))


def compute_sample_stability(tables: Tables) -> DataFrame:
    """Compute the PSI of the capped, median-imputed inputs between each model's train and validation samples."""
    caps = Release(tables).caps
    medians, samples = run_concurrently(
        tables.spark,
        lambda: compute_capped_medians(tables.borrowers(), caps),
        lambda: checkpoint(tables.samples(*FEATURES).drop("borrower_id")),
    )
    inputs = build_constant_imputer(caps, medians).transform(samples)
    train = inputs.filter("split = 'train'")
    validation = inputs.filter("split = 'validation'")
    return stability.compute_feature_psi(train, validation, INPUTS, ["model_id"])


def write_stability_table(outputs: Outputs, psi_df: DataFrame) -> DataFrame:
    """Write the ``stability_table`` report, rounded and sorted by descending PSI, and return the unrounded values."""
    psi_df = checkpoint(psi_df)
    rounded = psi_df.withColumn("psi", round_half_even("psi"))
    outputs.report("stability_table", rounded, F.desc("psi"), *psi_df.columns)
    return psi_df


def applicant_psi_report(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compute each feature's PSI between borrowers and applicants, per portfolio."""
    borrowers, applicants = _load_capped_populations(
        Tables(spark, data_dir), release_dir, "portfolio"
    )
    return stability.compute_feature_psi(
        borrowers, applicants, FEATURES, ["portfolio"], how="inner"
    )


def psi_by_month(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compute each feature's monthly PSI against the borrower baseline, with alert and re-validation status."""
    borrowers, applicants = _load_capped_populations(
        Tables(spark, data_dir), release_dir
    )
    baseline = stability.fit_baseline_bins(
        unpivot_features(borrowers, FEATURES), ["feature"]
    )
    counts = stability.bin_counts(
        unpivot_features(applicants, FEATURES, _MONTH_KEYS), baseline, _MONTH_KEYS
    )
    return stability.psi(counts, baseline, _MONTH_KEYS).select(
        *_MONTH_KEYS, "feature", "psi", stability.monitoring_status()
    )


def drift_root_causes(
    spark: SparkSession,
    data_dir: str,
    min_percent: float = slices.MIN_SUPPORT_PERCENT,
    release_dir: str | None = None,
) -> DataFrame:
    """Rank the portfolio, branch and age band slices that explain each ``psi_by_month`` alert."""
    dimensions = ["portfolio", "branch_id", "band"]
    borrowers, applicants = _load_capped_populations(
        Tables(spark, data_dir), release_dir, "portfolio", "branch_id"
    )
    expected = unpivot_features(borrowers, FEATURES, dimensions)
    actual = unpivot_features(applicants, FEATURES, _MONTH_KEYS + dimensions)
    baseline = stability.fit_baseline_bins(expected, ["feature"])
    return slices.find_drift_root_causes(
        expected, actual, baseline, _MONTH_KEYS, dimensions, min_percent
    )


def psi_open_and_categorical(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compute monthly PSI with open-ended and categorical bins.

    Detects drift that decile bins miss: out-of-range values, rare counts and missing values.
    """
    populations = _load_capped_populations(Tables(spark, data_dir), release_dir)
    borrowers, applicants = (add_missing_indicators(df, IMPUTED) for df in populations)
    discrete = [name for name in INPUTS if name not in CONTINUOUS]
    baseline, categorical_psi = run_concurrently(
        spark,
        lambda: stability.fit_baseline_bins(
            unpivot_features(borrowers, CONTINUOUS), ["feature"]
        ),
        lambda: stability.compute_categorical_psi(
            unpivot_features(borrowers, discrete),
            unpivot_features(applicants, discrete, _MONTH_KEYS),
            _MONTH_KEYS,
        ),
    )
    continuous_psi = stability.compute_open_ended_psi(
        unpivot_features(applicants, CONTINUOUS, _MONTH_KEYS), baseline, _MONTH_KEYS
    )
    return continuous_psi.unionByName(categorical_psi)


def score_psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly PSI of each model's live scores against its validation scores. Requires no matured labels."""
    tables = Tables(spark, data_dir)
    expected = checkpoint(
        tables.submitted_scores().selectExpr("model_id", "score AS value")
    )
    baseline = stability.fit_baseline_bins(expected, ["model_id"])
    live_scores = tables.live_scores().select(
        "model_id",
        month_start("scored_at").alias("month_start"),
        F.col("score").alias("value"),
    )
    counts = stability.bin_counts(live_scores, baseline, _MONTH_KEYS)
    return stability.psi(counts, baseline, _MONTH_KEYS, how="inner").select(
        "model_id", *_MONTH_KEYS, "n", "psi", stability.validation_status()
    )


def data_quality_by_month(
    spark: SparkSession,
    data_dir: str,
    limit: float = monitoring.MAX_RATE_CHANGE,
    release_dir: str | None = None,
) -> DataFrame:
    """Compare each month's rates of missing and capped values with the borrower baseline."""
    tables = Tables(spark, data_dir)
    caps = Release.current(tables, release_dir).caps
    baseline_counts = monitoring.quality_counts(tables.borrowers(), FEATURES, caps)
    monthly_counts = monitoring.quality_counts(
        tables.monthly_applications(*FEATURES), FEATURES, caps, _MONTH_KEYS
    )
    return monitoring.data_quality(monthly_counts, baseline_counts, _MONTH_KEYS, limit)


def segment_drift(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Flag segments whose monthly share doubles, halves or drops to zero relative to the borrower baseline."""
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    baseline_counts = monitoring.segment_counts(release.segmented(tables.borrowers()))
    applicants = release.segmented(tables.monthly_applications(*FEATURES))
    monthly_counts = monitoring.segment_counts(applicants, _MONTH_KEYS)
    drift = monitoring.compute_segment_drift(
        monthly_counts, baseline_counts, release.centres, _MONTH_KEYS
    )
    return drift.withColumnRenamed("share", "month_share").drop("share_ratio")


def _load_capped_populations(
    tables: Tables, release_dir: str | None, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Load borrowers and monthly applications, capped but not imputed, with ``band`` derived from uncapped age."""
    caps = Release.current(tables, release_dir).caps
    applications = tables.monthly_applications(*FEATURES, *extra_columns)
    return cap_outliers(assign_bands(tables.borrowers()), caps), cap_outliers(
        assign_bands(applications), caps
    )
