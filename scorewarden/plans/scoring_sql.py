"""DuckDB reference queries for the scoring jobs."""

from scorewarden.plans.shared_sql import (
    APPLICANT_FACTORS,
    APPLICATIONS,
    BORROWER_FACTORS,
    LABELS,
    MATURITY_CUTOFF_SQL,
    unpivot_inputs_sql,
    metrics_sql,
    tree_scores_sql,
)


def _tree_and_linear_scores_sql(relation: str, factors_sql: str, key: str) -> str:
    return f"""
        SELECT {key}, segment_id, score AS tree_score, linear_score,
               (score >= 0.5)::INT AS predicted_default
        FROM {tree_scores_sql(factors_sql)}
        JOIN (SELECT {key}, 1 / (1 + exp(-sum(linear_weight * (x - linear_pivot) ORDER BY feature_no)))
                     AS linear_score
              FROM {unpivot_inputs_sql(relation, key)} GROUP BY {key}) USING ({key})"""


APPLICATION_SCORES = _tree_and_linear_scores_sql(
    APPLICATIONS, APPLICANT_FACTORS, "application_id"
)

_COHORT_SCORES = f"""(
    SELECT cohort, defaulted, unnest(['tree', 'linear']) AS model_name,
           unnest([tree_score, linear_score]) AS score
    FROM (SELECT 'development' AS cohort, defaulted, tree_score, linear_score
          FROM ({_tree_and_linear_scores_sql("borrowers", BORROWER_FACTORS, "borrower_id")})
          JOIN borrowers USING (borrower_id)
          UNION ALL
          SELECT 'out_of_time', defaulted, tree_score, linear_score
          FROM ({APPLICATION_SCORES}) JOIN {APPLICATIONS} USING (application_id)
          JOIN {LABELS} USING (application_id) WHERE applied_at < {MATURITY_CUTOFF_SQL}))"""

OUT_OF_TIME_BACKTEST = f"""
    SELECT model_name, cohort, n, auc, ks, brier,
           coalesce(auc > 0.75 AND ks > 0.40 AND 2 * auc - 1 > 0.60, false) AS meets_standard
    FROM {metrics_sql(_COHORT_SCORES, "model_name, cohort")}"""
