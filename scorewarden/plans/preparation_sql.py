"""DuckDB SQL equivalents of the preparation jobs, excluding steps that involve randomness."""

from scorewarden.plans.profiling_sql import (
    IMPUTED_VALUES,
    SKEWNESS,
    missingness_tests_sql,
)
from scorewarden.plans.shared_sql import (
    APPLICATIONS,
    pivot_inputs_sql,
    unpivot_inputs_sql,
)

_MEDIANS = f"""(
    SELECT feature, median(value) AS median FROM {unpivot_inputs_sql("borrowers", "borrower_id")}
    WHERE feature IN ('income', 'dependents') GROUP BY feature)"""


def median_imputed_sql(relation: str, keep_columns: str) -> str:
    """Wrap ``unpivot_inputs_sql`` to impute missing income and dependents with the borrower medians."""
    return f"""(
        SELECT * REPLACE (coalesce(value, median) AS value)
        FROM {unpivot_inputs_sql(relation, keep_columns)} LEFT JOIN {_MEDIANS} USING (feature))"""


PREPARED_INPUTS = f"""
    SELECT origin, row_id, {pivot_inputs_sql("value")}
    FROM (FROM {median_imputed_sql("borrowers", "'borrowers' AS origin, borrower_id AS row_id")}
          UNION ALL
          FROM {median_imputed_sql(APPLICATIONS, "'applications' AS origin, application_id AS row_id")})
    GROUP BY origin, row_id"""

# The p-value is twice the normal density integrated from sqrt(chi2) upwards, using the midpoint rule.
_P_VALUE = """
    sqrt(2 / pi()) / 1e4
    * list_sum([exp(-((sqrt(chi2) + (step + 0.5) / 1e4) ^ 2) / 2) FOR step IN range(100000)])"""

IMPUTATION_REPORT = f"""
    SELECT feature, a + b AS missing_n, (a + b) / (a + b + c + d) AS missing_rate, chi2,
           round({_P_VALUE}, 4) AS p_value, informative, a / nullif(a + b, 0) AS rate_missing,
           c / nullif(c + d, 0) AS rate_present, rate_ratio, skewness, median, mean,
           coalesce(abs(skewness) > 1, false) AS median_preferred, true AS consistent
    FROM {missingness_tests_sql("feature")}
    JOIN (SELECT feature, {SKEWNESS} AS skewness, median(value) AS median, avg(value) AS mean
          FROM {IMPUTED_VALUES} GROUP BY feature) USING (feature)"""

BALANCED_WEIGHTS = """
    SELECT borrower_id, portfolio, defaulted,
           count(*) OVER (PARTITION BY portfolio)
           / count(DISTINCT defaulted) OVER (PARTITION BY portfolio)
           / count(*) OVER (PARTITION BY portfolio, defaulted) AS weight
    FROM borrowers"""
