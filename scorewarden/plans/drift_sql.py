"""DuckDB SQL reference queries for the drift jobs."""

from scorewarden.plans.preparation_sql import median_imputed_sql
from scorewarden.plans.shared_sql import (
    APPLICANT_FACTORS,
    APPLICATIONS,
    AGE_BAND,
    BORROWER_FACTORS,
    LIVE_SCORES,
    MONITORING_STATUS,
    SUBMITTED_SCORES,
    VALIDATION_STATUS,
    bin_shares_sql,
    decile_edges_sql,
    unpivot_features_sql,
    unpivot_inputs_sql,
    psi,
)


def _expected_values_sql(keys: str) -> str:
    return (
        f"(SELECT {keys}, value FROM {unpivot_features_sql('borrowers', 'portfolio')})"
    )


def _actual_values_sql(keys: str) -> str:
    return f"(SELECT {keys}, value FROM {unpivot_features_sql(APPLICATIONS, 'portfolio, month_start')})"


def applicant_psi_sql(baseline_keys: str, keys: str, status_expr: str) -> str:
    """Build the query for PSI between borrowers and applicants, limited to groups present in both."""
    expected = _expected_values_sql(baseline_keys)
    actual = _actual_values_sql(keys)
    groups = f"(SELECT DISTINCT {keys} FROM {actual} SEMI JOIN {expected} USING ({baseline_keys}))"
    return f"SELECT * FROM {psi(expected, actual, baseline_keys, groups, status_expr)}"


QUANTILE_EDGES = f"SELECT * FROM {decile_edges_sql(_expected_values_sql('portfolio, feature'), 'portfolio, feature')}"

_ALL_FEATURES = "(SELECT feature FROM feature_specs)"
PSI_BIN_SHARES = f"""
    SELECT * FROM {bin_shares_sql(_expected_values_sql("feature"), _actual_values_sql("feature"), "feature", _ALL_FEATURES)}"""

APPLICANT_PSI = applicant_psi_sql(
    "portfolio, feature", "portfolio, feature", VALIDATION_STATUS
)
PSI_BY_MONTH = applicant_psi_sql("feature", "month_start, feature", MONITORING_STATUS)

_SPLIT_PSI = psi(
    "(SELECT * EXCLUDE (split) FROM samples WHERE split = 'train')",
    "(SELECT * EXCLUDE (split) FROM samples WHERE split = 'validation')",
    "model_id, feature",
    "(SELECT DISTINCT model_id, feature FROM samples)",
    VALIDATION_STATUS,
)
SAMPLE_PSI = f"""
    WITH samples AS MATERIALIZED (
        SELECT model_id, split, feature, value
        FROM (SELECT DISTINCT * FROM backtest_scores WHERE split IN ('train', 'validation'))
        JOIN {median_imputed_sql("borrowers", "borrower_id")} USING (borrower_id))
    SELECT * FROM {_SPLIT_PSI}"""

_LIVE_PSI = psi(
    "(FROM validation)",
    "(FROM live)",
    "model_id",
    """(SELECT model_id, month_start, count(*) AS n
        FROM live SEMI JOIN validation USING (model_id) GROUP BY ALL)""",
    VALIDATION_STATUS,
)
SCORE_PSI_BY_MONTH = f"""
    WITH validation AS (SELECT model_id, score AS value FROM {SUBMITTED_SCORES} WHERE split = 'validation'),
         live AS (SELECT model_id, month_start, score AS value FROM {LIVE_SCORES})
    SELECT * FROM {_LIVE_PSI}"""

OPEN_AND_CATEGORICAL_PSI = f"""
    WITH both_samples AS MATERIALIZED (
        SELECT month_start, feature, value
        FROM (FROM {unpivot_inputs_sql("borrowers", "NULL::DATE AS month_start")}
              UNION ALL FROM {unpivot_inputs_sql(APPLICATIONS, "month_start")})),
    cuts AS (
        SELECT feature, list(edge ORDER BY edge)[2:-2] AS cuts
        FROM {decile_edges_sql("(FROM both_samples WHERE month_start IS NULL)", "feature")} GROUP BY 1),
    shares AS (
        SELECT month_start, feature, bin,
               count(*) / sum(count(*)) OVER (PARTITION BY month_start, feature) AS share
        FROM (SELECT *, IF(feature IN ('utilization', 'age', 'debt_ratio', 'income', 'open_lines'),
                           len([cut FOR cut IN cuts IF cut <= value]), value) AS bin
              FROM both_samples JOIN cuts USING (feature) WHERE value IS NOT NULL)
        GROUP BY month_start, feature, bin),
    groups AS (SELECT DISTINCT month_start, feature FROM both_samples WHERE month_start IS NOT NULL),
    pairs AS (
        SELECT month_start, feature, a, e
        FROM (SELECT groups.*, bin, share AS e
              FROM groups JOIN shares USING (feature) WHERE shares.month_start IS NULL)
        FULL JOIN (SELECT * RENAME (share AS a) FROM shares) USING (month_start, feature, bin))
    SELECT month_start, feature,
           CASE WHEN count(a) > 0 THEN sum((coalesce(a, 1e-4) - coalesce(e, 1e-4))
                                           * ln(coalesce(a, 1e-4) / coalesce(e, 1e-4))) END AS psi
    FROM groups LEFT JOIN pairs USING (month_start, feature) GROUP BY ALL"""

_QUALITY_AGGREGATES = "count(*) AS n, count(*) - count(raw) AS gaps, count(*) FILTER (raw <> value) AS hits"
DATA_QUALITY_BY_MONTH = f"""
    SELECT month_start, feature, m.n, m.gaps / m.n AS missing_rate, m.hits / m.n AS cap_rate,
           b.gaps / b.n AS base_missing_rate, b.hits / b.n AS base_cap_rate,
           20 * greatest(abs(m.gaps * b.n - b.gaps * m.n), abs(m.hits * b.n - b.hits * m.n))
               > m.n * b.n AS alert
    FROM (SELECT month_start, feature, {_QUALITY_AGGREGATES}
          FROM {unpivot_features_sql(APPLICATIONS, "month_start")} GROUP BY ALL) m
    JOIN (SELECT feature, {_QUALITY_AGGREGATES}
          FROM {unpivot_features_sql("borrowers", "borrower_id")} GROUP BY ALL) b USING (feature)"""

SEGMENT_SIZES = f"""(
    WITH applicants AS (FROM {APPLICANT_FACTORS} JOIN {APPLICATIONS} USING (application_id))
    SELECT month_start, segment_id, coalesce(n, 0) AS n, total, coalesce(base_n, 0) AS base_n,
           (SELECT count(*) FROM borrowers) AS base_total
    FROM (SELECT month_start, count(*) AS total,
                 unnest((SELECT list(segment_id) FROM segment_centres)) AS segment_id
          FROM applicants GROUP BY month_start)
    LEFT JOIN (SELECT month_start, segment_id, count(*) AS n FROM applicants GROUP BY ALL)
        USING (month_start, segment_id)
    LEFT JOIN (SELECT segment_id, count(*) AS base_n FROM {BORROWER_FACTORS} GROUP BY ALL)
        USING (segment_id))"""

SEGMENT_DRIFT = f"""
    SELECT month_start, segment_id, n, n / total AS month_share, base_n / base_total AS base_share,
           CASE WHEN n = 0 AND base_n = 0 THEN 'steady' WHEN n = 0 THEN 'emptied'
                WHEN n * base_total >= 2 * base_n * total THEN 'doubled'
                WHEN 2 * n * base_total <= base_n * total THEN 'halved' ELSE 'steady' END AS status,
           sum((a - e) * ln(a / e)) OVER (PARTITION BY month_start) AS membership_psi
    FROM (SELECT *, IF(n = 0, 1e-4, n / total) AS a, IF(base_n = 0, 1e-4, base_n / base_total) AS e
          FROM {SEGMENT_SIZES})"""


def _slice_counts_sql(relation: str, month_prefix: str) -> str:
    """Build the query for row counts per slice and bin. ``free`` is the grouping bitmask of rolled-up dimensions."""
    banded = f"(SELECT *, {AGE_BAND} AS band FROM {relation})"
    return f"""(
        SELECT {month_prefix} feature, bin_no, portfolio, branch_id, band, grouping(portfolio, branch_id, band) AS free,
               count(*) AS n
        FROM {unpivot_features_sql(banded, f"{month_prefix} portfolio, branch_id, band")} JOIN bins USING (feature)
        WHERE value >= bin_low AND (value < bin_high OR (value = bin_high AND bin_no = last_bin))
        GROUP BY {month_prefix} feature, bin_no, CUBE (portfolio, branch_id, band)
        HAVING free < 7 AND free = 4 * (portfolio IS NULL)::INT + 2 * (branch_id IS NULL)::INT + (band IS NULL)::INT)"""


def _slice_psi_sql(expected_col: str, actual_col: str) -> str:
    actual_share, expected_share = (
        f"IF({col} = 0, 1e-4, {col} / {col}_total)"
        for col in (actual_col, expected_col)
    )
    return f"CASE WHEN sum({expected_col}) > 0 AND sum({actual_col}) > 0 THEN sum(({actual_share} - {expected_share}) * ln({actual_share} / {expected_share})) END"


DRIFT_ROOT_CAUSES = f"""
    WITH bins AS MATERIALIZED (SELECT *, max(bin_no) OVER (PARTITION BY feature) AS last_bin FROM ({PSI_BIN_SHARES})),
    alerts AS MATERIALIZED (SELECT month_start, feature, psi FROM ({PSI_BY_MONTH}) WHERE psi > 0.20),
    was AS (SELECT *, (portfolio, branch_id, band)::VARCHAR AS slice FROM {_slice_counts_sql("borrowers", "")}),
    now AS MATERIALIZED (
        SELECT *, (portfolio, branch_id, band)::VARCHAR AS slice FROM {_slice_counts_sql(APPLICATIONS, "month_start,")}),
    grid AS (
        SELECT slices.*, psi, bin_no, coalesce(was.n, 0) AS e, coalesce(now.n, 0) AS a,
               expected_n - e AS other_e, actual_n - a AS other_a
        FROM (SELECT DISTINCT month_start, feature, portfolio, branch_id, band, slice FROM now) slices
        JOIN {bin_shares_sql(_expected_values_sql("feature"), _actual_values_sql("month_start, feature"), "feature", "(FROM alerts)")}
            USING (month_start, feature)
        LEFT JOIN was USING (feature, bin_no, slice) LEFT JOIN now USING (month_start, feature, bin_no, slice)),
    totals AS (
        SELECT *, sum(e) OVER own AS e_total, sum(a) OVER own AS a_total,
               sum(other_e) OVER own AS other_e_total, sum(other_a) OVER own AS other_a_total
        FROM grid WINDOW own AS (PARTITION BY month_start, feature, slice))
    SELECT *, CASE WHEN psi_without IS NOT NULL THEN rank() OVER (
                  PARTITION BY month_start, feature ORDER BY round(psi_without, 9) NULLS LAST)::INT END AS place
    FROM (SELECT month_start, feature, portfolio, branch_id, band, psi, sum(e)::BIGINT AS expected_n,
                 sum(a)::BIGINT AS actual_n, {_slice_psi_sql("e", "a")} AS slice_psi,
                 {_slice_psi_sql("other_e", "other_a")} AS psi_without
          FROM totals WHERE 100 * a_total >= a_total + other_a_total
          GROUP BY month_start, feature, portfolio, branch_id, band, psi)"""
