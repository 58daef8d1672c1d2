"""DuckDB SQL equivalents of the model explanation jobs."""

from scorewarden.plans.shared_sql import (
    APPLICANT_FACTORS,
    APPLICATIONS,
    AGE_BAND,
    BASE_VALUE,
    BORROWER_FACTORS,
    NODES,
    TERMS,
    unpivot_inputs_sql,
    metrics_sql,
    round_half_even_sql,
    segmented,
    term_values,
    tree_scores_sql,
)


def _shapley_ctes(factors: str, key: str) -> str:
    """Build CTEs that compute exact Shapley values by enumerating coalitions, ending in ``shapley``.

    Sets of terms are bit masks: ``pattern`` holds the leaf conditions a row satisfies, and ``known`` is a coalition.
    """
    return f"""
        WITH RECURSIVE tree_nodes AS MATERIALIZED {NODES},
        climbs(tree_id, leaf, node, term, threshold, goes_left, share) AS (
            SELECT tree_id, node, node, NULL::VARCHAR, NULL::DOUBLE, true, 1::DOUBLE
            FROM tree_nodes WHERE term IS NULL
            UNION ALL
            SELECT c.tree_id, c.leaf, p.node, p.term, p.threshold, p.left_node = c.node,
                   here.cover / p.cover
            FROM climbs c JOIN tree_nodes here USING (tree_id, node)
            JOIN tree_nodes p ON p.tree_id = c.tree_id AND c.node IN (p.left_node, p.right_node)),
        conditions AS MATERIALIZED (
            SELECT tree_id, leaf, term, product(share) AS share,
                   coalesce(max(threshold) FILTER (NOT goes_left), '-inf'::DOUBLE) AS low,
                   coalesce(min(threshold) FILTER (goes_left), 'inf'::DOUBLE) AS high,
                   1 << (row_number() OVER (PARTITION BY tree_id, leaf ORDER BY term) - 1) AS flag,
                   count(*) OVER (PARTITION BY tree_id, leaf)::INT AS players
            FROM climbs WHERE term IS NOT NULL GROUP BY tree_id, leaf, term),
        games AS (
            SELECT tree_id, leaf, game >> players AS pattern, game % (1 << players) AS known,
                   product(IF(game & flag = 0, share, sign((game >> players) & flag))) AS reach
            FROM (SELECT *, unnest(range(1 << (2 * players))) AS game FROM conditions) GROUP BY ALL),
        payoffs AS (
            SELECT c.tree_id, c.leaf, c.term, a.pattern,
                   sum(leaf_value * (b.reach - a.reach) * gamma(bit_count(a.known) + 1)
                       * gamma(players - bit_count(a.known)) / gamma(players + 1)) AS payoff
            FROM conditions c JOIN games a USING (tree_id, leaf)
            JOIN games b USING (tree_id, leaf, pattern)
            JOIN tree_nodes n ON n.tree_id = c.tree_id AND n.node = c.leaf
            WHERE a.known & flag = 0 AND b.known = a.known + flag GROUP BY ALL),
        row_terms AS MATERIALIZED {term_values(factors)},
        patterns AS (
            SELECT {key}, tree_id, leaf,
                   bit_or(IF(term_value > low AND term_value <= high, flag, 0)) AS pattern
            FROM row_terms JOIN conditions USING (term) GROUP BY ALL),
        shapley AS (
            SELECT {key}, term, fsum(payoff) AS attribution
            FROM patterns JOIN payoffs USING (tree_id, leaf, pattern) GROUP BY ALL)"""


def _attributions_sql(factors: str, key: str) -> str:
    return f"({_shapley_ctes(factors, key)} SELECT * FROM row_terms JOIN shapley USING ({key}, term))"


_BORROWER_ATTRIBUTIONS = _attributions_sql(BORROWER_FACTORS, "borrower_id")

TERM_EFFECTS = f"""
    SELECT term_no, term, avg(abs(attribution)) AS mean_abs, stddev_pop(abs(attribution)) AS spread,
           CASE WHEN min(term_value) < max(term_value) AND stddev_pop(attribution) > 1e-14
                THEN corr(term_value, attribution) END AS correlation
    FROM {_BORROWER_ATTRIBUTIONS} GROUP BY term_no, term"""

SCORE_BREAKDOWNS = f"""
    SELECT borrower_id, {BASE_VALUE} AS base_value, log_odds,
           sum(greatest(attribution, 0)) AS positive_sum, sum(least(attribution, 0)) AS negative_sum,
           arg_max(term, (round(abs(attribution), 9), -term_no)) AS top_term,
           arg_max(attribution, (round(abs(attribution), 9), -term_no)) AS top_attribution
    FROM {_BORROWER_ATTRIBUTIONS} JOIN {tree_scores_sql(BORROWER_FACTORS)} USING (borrower_id)
    GROUP BY borrower_id, log_odds"""

TERM_IMPORTANCE = f"""
    SELECT row_number() OVER (ORDER BY mean_abs DESC, term_no)::INT AS place, term, mean_abs,
           correlation
    FROM ({TERM_EFFECTS}) QUALIFY place <= 20"""

_RISKIEST = f"""(
    FROM {tree_scores_sql(BORROWER_FACTORS)} ORDER BY round(log_odds, 9) DESC, borrower_id LIMIT 1)"""
RISKIEST_BORROWER = f"""
    SELECT term, borrower_id, term_value, attribution, {BASE_VALUE} AS base_value, log_odds
    FROM {_attributions_sql(_RISKIEST, "borrower_id")}"""

DIRECTION_CHECK = f"""
    SELECT feature, expected_sign, correlation,
           CASE sign(correlation) WHEN expected_sign THEN 'confirmed'
                WHEN -expected_sign THEN 'contradicted' ELSE 'unknown' END AS verdict
    FROM (VALUES ('utilization', 1), ('debt_ratio', 1), ('late_30_59', 1), ('late_60_89', 1),
                 ('late_90', 1), ('age', -1), ('income', -1)) theory(feature, expected_sign)
    LEFT JOIN ({TERM_EFFECTS}) ON term = feature"""

AGE_ATTRIBUTION_BY_BAND = f"""
    SELECT portfolio, {AGE_BAND} AS band, count(*) AS n, avg(own) AS mean_age_effect,
           avg(abs(own)) AS mean_abs_age_effect, avg(total - own) AS mean_other_effect
    FROM (SELECT borrower_id, sum(attribution) AS total,
                 sum(IF('age' IN string_split(term, '*'), attribution, 0)) AS own
          FROM {_BORROWER_ATTRIBUTIONS} GROUP BY borrower_id)
    JOIN borrowers USING (borrower_id) GROUP BY ALL"""

_HIGH_RISK = f"(FROM {tree_scores_sql(APPLICANT_FACTORS)} WHERE score >= 0.5)"
HIGH_RISK_REASONS = f"""
    SELECT application_id,
           row_number() OVER (
               PARTITION BY application_id ORDER BY round(attribution, 9) DESC, term_no)::INT AS place,
           term, attribution, score AS tree_score
    FROM {_attributions_sql(_HIGH_RISK, "application_id")}
    WHERE round(attribution, 9) > 0 QUALIFY place <= 3"""

# Scenario k increases input k by 10%, scenario -k decreases it by 10%, and scenario 0 is the baseline.
_SCENARIO_INPUTS = f"""(
    SELECT * REPLACE (x * CASE scenario WHEN feature_no THEN 1.1 WHEN -feature_no THEN 0.9
                               ELSE 1 END AS x)
    FROM (SELECT *, unnest(range(-12, 13)) AS scenario
          FROM {unpivot_inputs_sql("borrowers", "borrower_id")}))"""
_SCENARIO_SCORES = f"""(
    SELECT scenario, portfolio, defaulted, score,
           score - max(IF(scenario = 0, score, NULL)) OVER (PARTITION BY borrower_id) AS delta
    FROM {tree_scores_sql(segmented(_SCENARIO_INPUTS, "borrower_id, scenario"))}
    JOIN borrowers USING (borrower_id))"""

PERTURBATION_DELTAS = f"""
    SELECT portfolio, feature, (10 * sign(scenario))::INT AS change_pct, avg(delta) AS mean_delta
    FROM {_SCENARIO_SCORES} JOIN feature_specs ON abs(scenario) = feature_no GROUP BY ALL"""

SENSITIVITY_RANK = f"""
    SELECT feature, delta_up, delta_down, (abs(delta_up) + abs(delta_down)) / 2 AS avg_abs_delta,
           row_number() OVER (ORDER BY round(avg_abs_delta, 7) DESC, feature_no)::INT AS place
    FROM (SELECT feature, feature_no, {round_half_even_sql("avg(delta) FILTER (scenario > 0)", 5)} AS delta_up,
                 {round_half_even_sql("avg(delta) FILTER (scenario < 0)", 5)} AS delta_down
          FROM {_SCENARIO_SCORES} JOIN feature_specs ON abs(scenario) = feature_no
          GROUP BY feature, feature_no)"""

AUC_SENSITIVITY = f"""
    WITH aucs AS MATERIALIZED {metrics_sql(_SCENARIO_SCORES, "scenario")}
    SELECT * EXCLUDE (feature_no),
           (abs(auc_up - base_auc) + abs(auc_down - base_auc)) / 2 AS avg_abs_change,
           row_number() OVER (
               ORDER BY round(avg_abs_change, 12) DESC NULLS LAST, feature_no)::INT AS place
    FROM (SELECT feature, feature_no, (SELECT auc FROM aucs WHERE scenario = 0) AS base_auc,
                 up.auc AS auc_up, down.auc AS auc_down
          FROM feature_specs JOIN aucs up ON up.scenario = feature_no
          JOIN aucs down ON down.scenario = -feature_no)"""

_BORROWER_INPUTS = unpivot_inputs_sql("borrowers", "borrower_id")
_GRID = f"""(
    SELECT *, row_number() OVER (PARTITION BY swept ORDER BY grid_value)::INT AS grid_no
    FROM (SELECT DISTINCT feature AS swept, min(x) AS grid_value
          FROM (SELECT feature, x, unnest([10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99]) AS pct,
                       count(*) OVER (PARTITION BY feature ORDER BY x) AS up_to,
                       count(*) OVER (PARTITION BY feature) AS n
                FROM {_BORROWER_INPUTS}
                WHERE feature LIKE 'late%' OR feature IN ('utilization', 'debt_ratio', 'age', 'income'))
          WHERE 100 * up_to >= pct * n GROUP BY feature, pct))"""
_SWEPT_INPUTS = f"(SELECT * REPLACE (IF(feature = swept, grid_value, x) AS x) FROM {_BORROWER_INPUTS}, {_GRID})"

MONOTONICITY = f"""
    SELECT swept AS feature, grid_no, grid_value, avg(score) AS mean_score,
           sum(wrong)::BIGINT AS wrong_way, sum(changed)::BIGINT AS segment_changes,
           sum(wrong * changed)::BIGINT AS wrong_way_changed
    FROM (SELECT *, log_odds - lag(log_odds) OVER sweep AS rise,
                 IF(swept IN ('age', 'income'), rise > 1e-9, rise < -1e-9)::INT AS wrong,
                 (segment_id <> lag(segment_id) OVER sweep)::INT AS changed
          FROM {tree_scores_sql(segmented(_SWEPT_INPUTS, "borrower_id, swept, grid_no, grid_value"))}
          WINDOW sweep AS (PARTITION BY borrower_id, swept ORDER BY grid_no))
    GROUP BY ALL"""

TERM_INTERACTIONS = f"""
    {_shapley_ctes(BORROWER_FACTORS, "borrower_id")},
    coalitions AS (
        SELECT tree_id, leaf, pattern, c.term AS term_a, d.term AS term_b,
               known + unnest([0, c.flag, d.flag, c.flag + d.flag]) AS known,
               unnest([1, -1, -1, 1]) * gamma(bit_count(games.known) + 1)
                   * gamma(c.players - bit_count(games.known) - 1) / gamma(c.players) / 2 AS weight
        FROM conditions c JOIN conditions d USING (tree_id, leaf) JOIN games USING (tree_id, leaf)
        WHERE c.flag <> d.flag AND games.known & (c.flag + d.flag) = 0),
    joint_payoffs AS (
        SELECT c.tree_id, leaf, pattern, term_a, term_b, sum(leaf_value * weight * reach) AS payoff
        FROM coalitions c JOIN games USING (tree_id, leaf, pattern, known)
        JOIN tree_nodes n ON n.tree_id = c.tree_id AND n.node = leaf GROUP BY ALL),
    joint AS MATERIALIZED (
        SELECT borrower_id, term_a, term_b, fsum(payoff) AS value
        FROM patterns JOIN joint_payoffs USING (tree_id, leaf, pattern) GROUP BY ALL),
    alone AS (
        SELECT borrower_id, term, term, attribution - coalesce(sum(value), 0)
        FROM shapley LEFT JOIN (SELECT borrower_id, term_a AS term, value FROM joint) USING (borrower_id, term)
        GROUP BY borrower_id, term, attribution)
    SELECT term_a, term_b, avg(value) AS mean_value, avg(abs(value)) AS mean_abs, max(abs(value)) AS max_abs
    FROM (FROM joint UNION ALL FROM alone) JOIN {TERMS} a ON a.term = term_a JOIN {TERMS} b ON b.term = term_b
    WHERE a.term_no <= b.term_no GROUP BY ALL"""

_CITED_REASONS = f"""(
    SELECT application_id, log_odds AS old_log_odds, score AS old_score, feature AS cited_feature,
           row_number() OVER (PARTITION BY application_id ORDER BY round(sum(share), 9) DESC, feature_no)::INT AS place
    FROM (SELECT application_id, log_odds, score, attribution / len(string_split(term, '*')) AS share,
                 replace(unnest(string_split(term, '*')), '_missing', '') AS feature
          FROM {_attributions_sql(_HIGH_RISK, "application_id")})
    JOIN feature_specs USING (feature) GROUP BY application_id, log_odds, score, feature, feature_no
    HAVING round(sum(share), 9) > 0 QUALIFY place <= 3)"""
_COUNTERFACTUAL_INPUTS = f"""(
    SELECT * REPLACE (CASE feature WHEN cited_feature THEN fill_value WHEN cited_feature || '_missing' THEN 0
                      ELSE x END AS x)
    FROM {unpivot_inputs_sql(APPLICATIONS, "application_id")} JOIN {_CITED_REASONS} USING (application_id))"""

REASON_TESTS = f"""
    SELECT feature, place, count(score) AS cited, count(*) FILTER (old_log_odds - log_odds > 1e-9) AS confirmed,
           count(*) FILTER (score < 0.5) AS cleared, avg(old_score - score) AS mean_drop
    FROM (SELECT feature, unnest([1, 2, 3]) AS place FROM feature_specs WHERE feature NOT LIKE '%missing')
    LEFT JOIN (
        SELECT *, cited_feature AS feature
        FROM {tree_scores_sql(segmented(_COUNTERFACTUAL_INPUTS, "application_id, cited_feature, place, old_log_odds, old_score"))})
        USING (feature, place)
    GROUP BY ALL"""

SIMILAR_BORROWERS = f"""
    WITH scored AS MATERIALIZED (SELECT *, factors[:12] AS inputs FROM {tree_scores_sql(BORROWER_FACTORS)})
    SELECT a.borrower_id, a.segment_id, a.score AS tree_score, b.borrower_id AS neighbour_id,
           list_distance(a.inputs, b.inputs) AS distance, b.segment_id AS neighbour_segment_id,
           b.score AS neighbour_score, (a.score >= 0.5) <> (b.score >= 0.5) AS decision_differs
    FROM scored a JOIN scored b ON a.borrower_id <> b.borrower_id
    QUALIFY row_number() OVER (PARTITION BY a.borrower_id ORDER BY round(distance, 9), neighbour_id) = 1"""
