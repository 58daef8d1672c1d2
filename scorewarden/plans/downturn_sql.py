"""DuckDB SQL reference implementation of the job in ``downturn``."""

from scorewarden.plans.shared_sql import (
    BORROWER_FACTORS,
    unpivot_inputs_sql,
    segmented,
    tree_scores_sql,
)

_SHOCKED_BORROWERS = """(
    SELECT 'mild' AS scenario, * REPLACE (
        income * 0.9 AS income, debt_ratio * 1.1 AS debt_ratio, utilization * 1.1 AS utilization)
    FROM borrowers
    UNION ALL SELECT 'adverse', * REPLACE (
        income * 0.8 AS income, debt_ratio * 1.25 AS debt_ratio, utilization * 1.25 + 0.05 AS utilization)
    FROM borrowers
    UNION ALL SELECT 'severe', * REPLACE (
        income * 0.65 AS income, debt_ratio * 1.5 AS debt_ratio, utilization * 1.5 + 0.1 AS utilization,
        late_30_59::DOUBLE + 1 AS late_30_59)
    FROM borrowers)"""

_SCENARIO_KEYS = "borrower_id, scenario"

SEGMENT_MIGRATION = f"""
    WITH variants AS (
        SELECT {_SCENARIO_KEYS}, calm.segment_id AS from_segment, shocked.segment_id AS to_segment,
               unnest(['calm', 'held', 'stressed']) AS kind,
               unnest([calm.factors, shocked.factors[:12] || calm.factors[13:], shocked.factors]) AS factors
        FROM {segmented(unpivot_inputs_sql(_SHOCKED_BORROWERS, _SCENARIO_KEYS), _SCENARIO_KEYS)} shocked
        JOIN {BORROWER_FACTORS} calm USING (borrower_id)),
    cases AS (
        SELECT {_SCENARIO_KEYS}, from_segment, to_segment, max(log_odds) FILTER (kind = 'calm') AS calm,
               max(log_odds) FILTER (kind = 'held') AS held, max(log_odds) FILTER (kind = 'stressed') AS stressed
        FROM {tree_scores_sql("variants")} GROUP BY ALL)
    SELECT scenario, from_segment, to_segment, count(*) AS n,
           avg(1 / (1 + exp(-calm))) AS calm_score, avg(1 / (1 + exp(-stressed))) AS stressed_score,
           avg(held - calm) AS direct_effect, avg(stressed - held) AS segment_effect,
           count(*) FILTER (calm < 0 AND stressed >= 0) AS newly_declined,
           count(*) FILTER (calm >= 0 AND stressed < 0) AS newly_approved,
           count(*) FILTER (stressed - calm < -1e-9) AS wrong_way,
           count(*) FILTER (stressed - calm < -1e-9 AND held - calm >= -1e-9) AS wrong_by_segment
    FROM cases GROUP BY ALL"""
