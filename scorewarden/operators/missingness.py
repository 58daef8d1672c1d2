"""Statistical tests for informative missingness, and diagnostics for median imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import (
    chi2_p_value,
    rate_ratio,
    round_half_even,
    yates_chi2,
)
from scorewarden.operators.cleaning import FillValues
from scorewarden.operators.frames import aggregate_features
from scorewarden.operators.profile import feature_profile

SIGNIFICANCE_LEVEL = 0.05
MEDIAN_PREFERRED_SKEWNESS = 1.0
FILL_TOLERANCE = 1e-6


def build_missingness_crosstab(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build a 2x2 contingency table per feature: missing or present by defaulted (bad) or not (good)."""

    def build_count_exprs(feature: str) -> dict[str, str]:
        return {
            f"{state}_{outcome}": f"count_if({sql.present(feature)} {null_check} AND {LABEL} = {label})"
            for state, null_check in (
                ("missing", "IS NULL"),
                ("present", "IS NOT NULL"),
            )
            for outcome, label in (("bad", 1), ("good", 0))
        }

    return aggregate_features(df, features, build_count_exprs, by)


def run_missingness_tests(crosstab: DataFrame) -> DataFrame:
    """Add the chi-square test of independence and the default rates for missing and present values."""
    chi2 = yates_chi2("missing_bad", "missing_good", "present_bad", "present_good")
    return (
        crosstab.select(
            "*",
            F.expr("missing_bad + missing_good AS missing_n"),
            F.expr("present_bad + present_good AS present_n"),
            chi2.alias("chi2"),
        )
        .select(
            "*",
            chi2_p_value(F.col("chi2")).alias("p_value"),
            F.expr("try_divide(missing_n, missing_n + present_n) AS missing_rate"),
            F.expr("try_divide(missing_bad, missing_n) AS rate_missing"),
            F.expr("try_divide(present_bad, present_n) AS rate_present"),
            rate_ratio("missing_bad", "missing_n", "present_bad", "present_n").alias(
                "rate_ratio"
            ),
        )
        .withColumn("informative", F.col("p_value") < SIGNIFICANCE_LEVEL)
    )


def check_imputation_consistency(
    raw: DataFrame, imputed: DataFrame, key: str, medians: FillValues
) -> DataFrame:
    """Check per feature that every value missing in ``raw`` and filled in ``imputed`` is as expected.

    The expected value is the row's ``<feature>_estimate`` if ``raw`` has that column, otherwise the ``median``.
    """
    expected = {
        name: (
            sql.quoted(f"{name}_estimate")
            if f"{name}_estimate" in raw.columns
            else sql.double(median)
        )
        for name, median in medians.items()
    }
    incomplete_rows = raw.filter(
        " OR ".join(f"{sql.present(name)} IS NULL" for name in medians)
    )
    fill_struct = sql.struct(
        {
            name: f"IF({sql.present(name)} IS NULL, {expected[name]}, NULL)"
            for name in medians
        }
    )

    def build_check_exprs(name: str) -> dict[str, str]:
        is_mismatch = f"abs({sql.present(name)} - _due.{sql.quoted(name)}) > {sql.double(FILL_TOLERANCE)}"
        return {
            "median": sql.double(medians[name]),
            "consistent": f"count_if({is_mismatch}) = 0",
        }

    joined = incomplete_rows.selectExpr(key, f"{fill_struct} AS _due").join(
        imputed.select(key, *medians), key
    )
    return aggregate_features(joined, medians, build_check_exprs)


def imputation_report(
    raw: DataFrame, imputed: DataFrame, key: str, medians: FillValues
) -> DataFrame:
    """Return one row of median imputation diagnostics for each feature in ``medians``."""
    features = list(medians)
    is_skewed = F.abs("skewness") > MEDIAN_PREFERRED_SKEWNESS
    return (
        run_missingness_tests(build_missingness_crosstab(raw, features))
        .join(feature_profile(raw, features), "feature", "left")
        .join(check_imputation_consistency(raw, imputed, key, medians), "feature")
        .select(
            "feature",
            "missing_n",
            "missing_rate",
            "chi2",
            round_half_even("p_value").alias("p_value"),
            "informative",
            "rate_missing",
            "rate_present",
            "rate_ratio",
            "skewness",
            "median",
            "mean",
            F.coalesce(is_skewed, F.lit(False)).alias("median_preferred"),
            "consistent",
        )
    )


def compute_imputation_errors(estimates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the errors of ``estimate`` and ``median_fill`` against ``observed``, per group and ``method``.

    ``n`` counts the rows compared, and ``filled_share`` is the share of the group without an observation.
    """
    unpivoted = estimates.unpivot(
        [*by, "observed"], ["estimate", "median_fill"], "method", "fill"
    )
    return unpivoted.groupBy(*by, "method").agg(
        F.expr("count(fill - observed) AS n"),
        F.expr("avg(fill - observed) AS bias"),
        F.expr("avg(abs(fill - observed)) AS mean_absolute_error"),
        F.expr("sqrt(avg(pow(fill - observed, 2))) AS root_mean_squared_error"),
        F.expr("count_if(observed IS NULL) / count(*) AS filled_share"),
    )
