"""DuckDB SQL equivalents of the governance jobs."""

from scorewarden.plans.drift_sql import PSI_BY_MONTH, SAMPLE_PSI
from scorewarden.plans.fair_lending_sql import (
    FAIRNESS_BY_HALF_YEAR,
    MODEL_SUMMARY_METRICS,
)
from scorewarden.plans.live_sql import PERFORMANCE_DECAY
from scorewarden.plans.shared_sql import round_half_even_sql

_IS_LATEST_REVIEW = "row_number() OVER (PARTITION BY model_id ORDER BY reviewed_at DESC, review_id DESC) = 1"

RISK_TIERS = f"""
    SELECT model_id, review_id, materiality / 30 AS materiality_share,
           regulatory / 30 AS regulatory_share, operational / 10 AS operational_share,
           complexity / 30 AS complexity_share,
           materiality + regulatory + operational + complexity AS total_points,
           3 - (total_points >= 50)::INT - (total_points >= 80)::INT AS tier
    FROM model_inventory LEFT JOIN (
        FROM model_reviews
        WHERE materiality BETWEEN 0 AND 30 AND regulatory BETWEEN 0 AND 30
          AND operational BETWEEN 0 AND 10 AND complexity BETWEEN 0 AND 30
        QUALIFY {_IS_LATEST_REVIEW}) USING (model_id)"""

FINDINGS_BY_SEVERITY = f"""
    SELECT model_id, category, count(*) AS n, count(*) FILTER (level = 3) AS n_high,
           count(*) FILTER (level = 2) AS n_medium, count(*) FILTER (level = 1) AS n_low,
           count(*) - count(level) AS n_unrated, max(level) AS max_severity
    FROM (SELECT model_id, finding.category,
                 list_position(['low', 'medium', 'high'], lower(trim(finding.severity, ' '))) AS level
          FROM (SELECT model_id, unnest(findings) AS finding
                FROM (FROM model_reviews QUALIFY {_IS_LATEST_REVIEW}))
          WHERE finding IS NOT NULL)
    GROUP BY model_id, category"""

_CHAMPIONS = f"""(
    WITH figures AS {MODEL_SUMMARY_METRICS},
    drift AS (
        SELECT model_id, max(psi) AS max_psi,
               list(feature ORDER BY shown DESC, feature_no) FILTER (shown > 0.10) AS drifted
        FROM (SELECT *, {round_half_even_sql("psi")} AS shown FROM ({SAMPLE_PSI}))
        JOIN feature_specs USING (feature) GROUP BY model_id)
    SELECT m.model_id, c.auc, c.ks, c.gini, c.auc_gap, b.auc AS baseline_auc, b.ks AS baseline_ks,
           b.gini AS baseline_gini, max_psi, coalesce(drifted, []) AS drifted,
           least(c.min_dir, b.min_dir) AS min_dir
    FROM model_inventory m LEFT JOIN drift USING (model_id)
    LEFT JOIN figures c ON c.model_id = m.model_id LEFT JOIN figures b ON b.model_id = m.baseline_id
    WHERE m.baseline_id IS NOT NULL)"""

CONTROL_CHECKLIST = f"""
    SELECT *, CASE WHEN evidence IS NULL THEN 'Review'
                   WHEN control = 'benchmarking' THEN IF(evidence > 0, 'Pass', 'Review')
                   WHEN control = 'outcomes' THEN IF(abs(evidence) <= 0.03, 'Pass', 'Review')
                   WHEN control = 'monitoring' THEN IF(evidence < 0.10, 'Pass', 'Monitor')
                   ELSE IF(evidence < 0.80, 'Issue', 'Pass') END AS status
    FROM (SELECT model_id,
                 unnest(['benchmarking', 'outcomes', 'monitoring', 'fair_lending']) AS control,
                 unnest([round(auc - baseline_auc, 4), auc_gap, max_psi, min_dir]) AS evidence
          FROM {_CHAMPIONS})"""

EXECUTIVE_SUMMARY = f"""
    SELECT model_id, auc, ks, gini, baseline_auc, baseline_ks, baseline_gini,
           len(drifted)::INT AS drifted_inputs,
           coalesce(array_to_string(drifted[:3], ', '), '') AS top_drifted, min_dir,
           coalesce(min_dir < 0.80, false) AS four_fifths_violated, total_points, tier
    FROM {_CHAMPIONS} JOIN ({RISK_TIERS}) USING (model_id)"""

REVALIDATION_QUEUE = f"""
    WITH last_month AS (FROM ({PSI_BY_MONTH}) QUALIFY month_start = max(month_start) OVER ()),
    last_quarter AS (
        FROM ({PERFORMANCE_DECAY})
        QUALIFY quarter_start = max(quarter_start) OVER (PARTITION BY model_id)),
    last_half AS (
        FROM ({FAIRNESS_BY_HALF_YEAR})
        QUALIFY half_start = max(half_start) OVER (PARTITION BY model_id)),
    triggers AS (
        SELECT model_id, tier,
               EXISTS (FROM last_month WHERE status = 'Re-validate') AS drift_trigger,
               model_id IN (SELECT model_id FROM last_quarter WHERE auc_alert OR ks_alert)
                   AS performance_trigger,
               model_id IN (SELECT model_id FROM last_half WHERE flagged) AS fairness_trigger
        FROM model_inventory JOIN ({RISK_TIERS}) USING (model_id) WHERE baseline_id IS NOT NULL)
    SELECT *, drift_trigger::INT + performance_trigger::INT + fairness_trigger::INT AS triggers_hit,
           row_number() OVER (ORDER BY triggers_hit DESC, tier NULLS LAST, model_id)::INT AS place
    FROM triggers"""
