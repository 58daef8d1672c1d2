"""Jobs that fit, apply and report on the champion model's feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from scorewarden.features import FEATURES, INPUTS, SEED
from scorewarden.models.release import Release
from scorewarden.operators import scaling, segments, terms
from scorewarden.operators.frames import create_parameter_table, spread
from scorewarden.operators.weights import woe_encode, build_woe_table
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables

_CENTRE_SCHEMA = "segment_id bigint, centre array<double>"


def standardize_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the applicants' inputs using the borrowers' mean and standard deviation."""
    tables = Tables(spark, data_dir)
    release = Release(tables)
    scales = scaling.fit_scales(release.stored_inputs(tables.borrowers()), INPUTS)
    applicants = release.stored_inputs(tables.applications(*FEATURES))
    return scaling.standardize(applicants, scales).select("application_id", *INPUTS)


def yeo_johnson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each input's Yeo-Johnson lambda on the borrowers by maximum likelihood."""
    tables = Tables(spark, data_dir)
    fits = scaling.fit_yeo_johnson(
        Release(tables).stored_inputs(tables.borrowers()), INPUTS
    )
    rows = [(name, fit.power, fit.log_likelihood) for name, fit in fits.items()]
    return create_parameter_table(
        spark, rows, "feature string, fitted_lambda double, log_likelihood double"
    )


def yeo_johnson_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the release's power transforms and scaling to every applicant."""
    tables = Tables(spark, data_dir)
    transformed = Release(tables).transformed(tables.applications(*FEATURES))
    return transformed.select("application_id", *INPUTS)


def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starts: int = segments.KMEANS_RESTARTS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the borrowers into 11 new segments and compare the fit with the stored segments.

    Selects the best of ``starts`` k-means runs and writes its centroids to ``centres``.
    """
    tables = Tables(spark, data_dir)
    release = Release(tables)
    borrowers = tables.borrowers().select("borrower_id", *FEATURES)
    transformed = release.transformed(spread(borrowers, "borrower_id"))
    centres = segments.fit_centres(
        transformed, release.inputs, "borrower_id", starts=starts, seed=seed
    )
    outputs = Outputs.of_job(tables, "kmeans_segments", output_dir)
    outputs.table(
        "centres", create_parameter_table(spark, list(centres.items()), _CENTRE_SCHEMA)
    )
    stored_assignments = segments.assign_segments(
        transformed, release.inputs, release.centres
    )
    stored_assignments = stored_assignments.withColumnRenamed(
        "squared_distance", "stored_distance"
    )
    return segments.assign_segments(
        stored_assignments, release.inputs, centres
    ).selectExpr(
        "borrower_id",
        "int(segment_id) AS cluster_no",
        "squared_distance",
        "stored_distance",
    )


def refit_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Refit the stored centroids on live applicants and return their old and new coordinates.

    Writes the updated ``centres`` without modifying the release.
    """
    tables = Tables(spark, data_dir)
    release = Release(tables)
    transformed = release.transformed(tables.applications(*FEATURES))
    new_centres, segment_sizes = segments.refit_centres(
        transformed, release.inputs, release.centres, iterations
    )
    outputs = Outputs.of_job(tables, "refit_segments", output_dir)
    outputs.table(
        "centres",
        create_parameter_table(spark, list(new_centres.items()), _CENTRE_SCHEMA),
    )
    rows = [
        (segment_id, *coordinate, segment_sizes[segment_id])
        for segment_id, centre in release.centres.items()
        for coordinate in zip(release.inputs, centre, new_centres[segment_id])
    ]
    schema = "segment_id bigint, feature string, old_value double, new_value double, n bigint"
    return create_parameter_table(spark, rows, schema)


def segment_woe_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each stored segment's weight of evidence on the current borrowers and write ``segment_woe``."""
    tables = Tables(spark, data_dir)
    release = Release(tables)
    woe_table = build_woe_table(
        release.segmented(tables.borrowers()), "segment_id", list(release.centres)
    )
    return Outputs.of_job(tables, "segment_woe_table", output_dir).table(
        "segment_woe", woe_table
    )


def woe_encode_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each applicant's branch with its weight of evidence, fitted on the borrowers."""
    tables = Tables(spark, data_dir)
    woe_table = build_woe_table(tables.borrowers(), "branch_id")
    return woe_encode(tables.applications("branch_id"), woe_table, "branch_id")


def polynomial_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 104 polynomial ``terms`` for every borrower and return summary statistics per term."""
    tables = Tables(spark, data_dir)
    release = Release(tables)
    segmented = release.segmented(spread(tables.borrowers(), "borrower_id"))
    expanded = terms.polynomial_features(segmented, release.terms, ["borrower_id"])
    outputs = Outputs.of_job(tables, "polynomial_terms", output_dir)
    outputs.table("terms", expanded, dictionary=False)
    return terms.compute_term_moments(segmented, release.terms).selectExpr(
        "term_no", "term", "mean", "population_std AS std", "min_value", "max_value"
    )


def anova_term_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 104 terms by ANOVA F-score against the default label and select the top 95%."""
    tables = Tables(spark, data_dir)
    release = Release(tables)
    segmented = release.segmented(spread(tables.borrowers(), "borrower_id"))
    return terms.select_percentile(
        terms.anova_f(segmented, release.terms), len(release.terms)
    )
