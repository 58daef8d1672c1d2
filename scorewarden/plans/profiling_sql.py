"""DuckDB reference queries for the profiling jobs."""

from scorewarden.plans.shared_sql import (
    APPLICATIONS,
    unpivot_features_sql,
    unpivot_inputs_sql,
    metrics_sql,
    percentiles_sql,
)

BORROWER_VALUES = unpivot_features_sql("borrowers", "branch_id, defaulted")
IMPUTED_VALUES = f"""(
    SELECT branch_id, defaulted, feature, raw AS value FROM {BORROWER_VALUES}
    WHERE feature IN ('income', 'dependents'))"""

SKEWNESS = """
    CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0
         ELSE skewness(value) END"""


def missingness_tests_sql(keys: str) -> str:
    """Build SQL for the missingness-by-default contingency table ``a b / c d``, its chi-squared test and rate ratio."""
    return f"""(
        SELECT *, coalesce((a + b + c + d) * greatest(abs(a * d - b * c) - (a + b + c + d) / 2, 0) ^ 2
                           / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0), 0) AS chi2,
               chi2 > 3.841458820694124 AS informative,
               (a / nullif(a + b, 0)) / (nullif(c, 0) / (c + d)) AS rate_ratio
        FROM (SELECT {keys},
                     count(*) FILTER (value IS NULL AND defaulted = 1) AS a,
                     count(*) FILTER (value IS NULL AND defaulted = 0) AS b,
                     count(value) FILTER (defaulted = 1) AS c,
                     count(value) FILTER (defaulted = 0) AS d
              FROM {IMPUTED_VALUES} GROUP BY ALL))"""


def _histogram_sql(values_sql: str, ranges_sql: str) -> str:
    return f"""(
        SELECT feature, bin_no, bin_low, bin_high,
               count(*) FILTER (value >= bin_low AND (value < bin_high OR bin_high = high)) AS n
        FROM (SELECT *, low + (high - low) * (bin_no - 1) / 60 AS bin_low,
                     IF(bin_no = 60, high, low + (high - low) * bin_no / 60) AS bin_high
              FROM (SELECT *, unnest(generate_series(1, IF(low = high, 1, 60)))::INT AS bin_no
                    FROM {ranges_sql} WHERE low IS NOT NULL))
        JOIN {values_sql} USING (feature) GROUP BY ALL)"""


CLASS_BALANCE = """
    SELECT model_id, coalesce(split, 'all') AS split, count(*) AS n,
           count(*) FILTER (defaulted = 1) AS defaulters,
           count(*) FILTER (defaulted = 0) AS non_defaulters, avg(defaulted) AS default_rate
    FROM (SELECT DISTINCT * FROM backtest_scores WHERE split IN ('train', 'validation')) members
    JOIN borrowers USING (borrower_id)
    GROUP BY model_id, ROLLUP (members.split)"""

FEATURE_PROFILE = f"""
    SELECT feature, count(value) AS n_present, 100 * avg((value IS NULL)::INT) AS missing_pct,
           avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
           max(value) AS max_value, {SKEWNESS} AS skewness
    FROM (SELECT feature, raw AS value FROM {BORROWER_VALUES}) GROUP BY feature"""

_FULL_RANGES = f"(SELECT feature, min(value) low, max(value) high FROM {BORROWER_VALUES} GROUP BY 1)"
CAPPED_HISTOGRAM = f"SELECT * FROM {_histogram_sql(BORROWER_VALUES, _FULL_RANGES)}"

_CLIPPED_RANGES = f"""(
    SELECT feature, min(quantile) AS low, max(quantile) AS high
    FROM {percentiles_sql(IMPUTED_VALUES, "feature", "[0, 99]")} GROUP BY feature)"""
TAIL_CLIPPED_HISTOGRAM = f"""
    SELECT * FROM {_histogram_sql(IMPUTED_VALUES, _CLIPPED_RANGES)}
    JOIN (SELECT feature, avg(value) AS mean, median(value) AS median
          FROM {IMPUTED_VALUES} GROUP BY feature) USING (feature)"""

CAP_AUDIT = f"""
    SELECT origin, feature, count(raw) AS n_present, count(*) FILTER (raw < lower_cap) AS low_hits,
           count(*) FILTER (raw > upper_cap) AS high_hits, max(raw) AS raw_max,
           max(value) AS capped_max, max(raw) IS DISTINCT FROM max(value) AS max_changed
    FROM (SELECT unnest(['borrowers', 'applications']) AS origin, feature
          FROM feature_specs WHERE coalesce(lower_cap, upper_cap) IS NOT NULL)
    LEFT JOIN (FROM {unpivot_features_sql("borrowers", "'borrowers' AS origin")}
               UNION ALL FROM {unpivot_features_sql(APPLICATIONS, "'applications' AS origin")})
    USING (origin, feature) GROUP BY origin, feature"""

MISSINGNESS_BY_BRANCH = f"""
    SELECT branch_id, feature, a AS missing_bad, b AS missing_good, c AS present_bad,
           d AS present_good, chi2, informative, rate_ratio
    FROM {missingness_tests_sql("branch_id, feature")}"""

_SCREENED = f"""(
    SELECT feature, unnest(['defaulted', 'young', 'senior']) AS target,
           unnest([defaulted, (age < 30)::INT, (age >= 60)::INT]) AS defaulted, sign, sign * value AS score
    FROM (SELECT *, unnest([1, -1]) AS sign FROM {unpivot_inputs_sql("borrowers", "defaulted, age")})
    WHERE value IS NOT NULL)"""

INPUT_SCREENING = f"""
    SELECT feature, target, coalesce(max(n), 0) AS n, coalesce(max(defaulters), 0) AS positives,
           max(auc) FILTER (sign = 1) AS auc, sum(sign * auc) AS gini, max(ks) FILTER (sign = 1) AS ks,
           max(ks) FILTER (sign = -1) AS ks_reversed,
           max(average_precision) FILTER (sign = 1) AS average_precision
    FROM (SELECT feature, unnest(['defaulted', 'young', 'senior']) AS target FROM feature_specs)
    LEFT JOIN {metrics_sql(_SCREENED, "feature, target, sign")} USING (feature, target)
    GROUP BY feature, target"""
