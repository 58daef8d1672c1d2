"""Data profiling jobs that run before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import FEATURES, IMPUTED, INPUTS, LABEL
from scorewarden.models.release import Release
from scorewarden.operators import cleaning, comparison, missingness, profile
from scorewarden.sources.tables import Tables

_MONITORED_PERCENTILES = (*range(10, 100, 10), 99)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defaulters and non-defaulters in each model's train and validation samples."""
    return profile.class_balance(Tables(spark, data_dir).samples(LABEL), ["model_id"])


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing rate, mean, standard deviation, range and skewness of each raw borrower feature."""
    return profile.feature_profile(Tables(spark, data_dir).borrowers(), FEATURES)


def capped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 60 equal-width bins for each capped borrower feature."""
    tables = Tables(spark, data_dir)
    capped_df = cleaning.cap_outliers(tables.borrowers(), Release(tables).caps)
    return profile.compute_histogram(capped_df, FEATURES)


def tail_clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and histogram (clipped at the 99th percentile) of each ``IMPUTED`` feature."""
    return profile.compute_clipped_histogram(
        Tables(spark, data_dir).borrowers(), IMPUTED
    )


def cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside each feature's caps, separately for borrowers and applications."""
    tables = Tables(spark, data_dir)
    caps = Release(tables).caps

    def audit_caps(origin: str, df: DataFrame) -> DataFrame:
        return cleaning.cap_audit(df, caps).select(F.lit(origin).alias("origin"), "*")

    applications = tables.applications(*FEATURES)
    return audit_caps("borrowers", tables.borrowers()).union(
        audit_caps("applications", applications)
    )


def missingness_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, per branch, whether a missing income or dependents count is associated with default."""
    borrowers = Tables(spark, data_dir).borrowers()
    crosstab = missingness.build_missingness_crosstab(borrowers, IMPUTED, ["branch_id"])
    test_results = missingness.run_missingness_tests(crosstab)
    return test_results.select(*crosstab.columns, "chi2", "informative", "rate_ratio")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each raw feature's monthly deciles and 99th percentile, with 0.1% relative rank error."""
    applications = Tables(spark, data_dir).monthly_applications(*FEATURES)
    return profile.approx_quantiles(
        applications, FEATURES, _MONITORED_PERCENTILES, ["month_start"]
    )


def input_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each capped input's univariate power to predict default and its strength as a proxy for age."""
    tables = Tables(spark, data_dir)
    age_flags = {band: F.col("band") == band for band in ("young", "senior")}
    borrowers = cleaning.add_missing_indicators(
        cleaning.assign_bands(tables.borrowers()), IMPUTED
    )
    capped_df = cleaning.cap_outliers(
        borrowers.withColumns(age_flags), Release(tables).caps
    )
    return comparison.screen_scores(capped_df, INPUTS, [LABEL, *age_flags])


def screen_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "borrowers",
    scores: str = "utilization",
    labels: str = LABEL,
) -> DataFrame:
    """Compute ranking metrics for score columns against binary label columns of any Parquet table.

    ``scores`` and ``labels`` are comma-separated column names.
    """
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return comparison.screen_scores(df, scores.split(","), labels.split(","))
