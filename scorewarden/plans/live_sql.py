"""DuckDB SQL equivalents of the jobs on the live score and decision logs."""

from scorewarden.plans.shared_sql import (
    APPLICATIONS,
    LABELS,
    LATEST_REPORTS,
    LIVE_SCORES,
    MATURED_SCORES,
    MATURITY_CUTOFF_SQL,
    SUBMITTED_SCORES,
    VALIDATION,
    metrics_sql,
    percentiles_sql,
    period_start_sql,
)

_VALIDATION_SCORES = f"(SELECT model_id, score AS value FROM {SUBMITTED_SCORES} WHERE split = 'validation')"

REVIEW_ROUTES = f"""
    SELECT application_id, model_id, band_low, band_high,
           CASE WHEN isnan(score) OR score < 0 OR score > 1 THEN 'review'
                WHEN score < band_low THEN 'approve' WHEN score > band_high THEN 'decline'
                ELSE 'review' END AS route
    FROM (SELECT DISTINCT * FROM score_log)
    LEFT JOIN (SELECT model_id, min(quantile) AS band_low, max(quantile) AS band_high
               FROM {percentiles_sql(_VALIDATION_SCORES, "model_id", "[45, 55]")} GROUP BY model_id)
    USING (model_id)"""

METRICS_BY_BRANCH = f"""
    SELECT model_id, branch_id, n, defaulters, auc, 2 * auc - 1 AS gini, ks, brier
    FROM {metrics_sql(MATURED_SCORES, "model_id, branch_id")}"""

PERFORMANCE_DECAY = f"""
    SELECT model_id, quarter_start, live.n, live.auc, live.ks, live.brier,
           base.auc - live.auc AS auc_drop, base.ks - live.ks AS ks_drop,
           live.brier - base.brier AS brier_rise,
           coalesce(round(auc_drop, 14) > 0.02, false) AS auc_alert,
           coalesce(round(ks_drop, 14) > 0.05, false) AS ks_alert,
           coalesce(round(brier_rise, 14) > 0, false) AS brier_worse
    FROM {metrics_sql(MATURED_SCORES, "model_id, quarter_start")} live
    LEFT JOIN {metrics_sql(VALIDATION, "model_id")} base USING (model_id)"""

ACTUAL_VS_PREDICTED = f"""
    SELECT model_id, quarter_start, count(*) AS n, avg(score) AS predicted_rate,
           avg(defaulted) AS actual_rate,
           (actual_rate - predicted_rate) / nullif(predicted_rate, 0) AS deviation,
           abs(actual_rate - predicted_rate) > predicted_rate / 10 AS recalibrate
    FROM {MATURED_SCORES} GROUP BY model_id, quarter_start"""

VALID_DECISIONS = """(
    SELECT DISTINCT decision_id, application_id, model_id, decided_at,
           lower(trim(model_decision, ' ')) AS advised, lower(trim(final_decision, ' ')) AS decided
    FROM credit_decisions
    WHERE advised IN ('approve', 'decline') AND decided IN ('approve', 'decline'))"""

OVERRIDE_RATE_BY_MONTH = f"""
    WITH months AS (
        SELECT model_id, {period_start_sql("month", "decided_at")} AS month_start, count(*) AS n,
               count(*) FILTER (advised = 'decline' AND decided = 'approve') AS to_approve,
               count(*) FILTER (advised = 'approve' AND decided = 'decline') AS to_decline,
               (to_approve + to_decline) / n AS override_rate
        FROM {VALID_DECISIONS} GROUP BY 1, 2)
    SELECT this.*, earlier.override_rate AS previous_rate,
           ['down', 'flat', 'up'][2 + sign(this.override_rate - earlier.override_rate)] AS trend
    FROM months this LEFT JOIN months earlier
    ON earlier.model_id = this.model_id AND earlier.month_start = this.month_start - INTERVAL 1 MONTH"""

OVERRIDE_OUTCOMES = f"""
    SELECT model_id, advised AS model_decision, decided AS final_decision, count(*) AS n,
           avg(defaulted) AS default_rate
    FROM {VALID_DECISIONS} JOIN {LABELS} USING (application_id)
    WHERE decided_at < {MATURITY_CUTOFF_SQL} GROUP BY ALL"""

DEFAULT_VINTAGES = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY vintage) AS n
        FROM (SELECT *, {period_start_sql("quarter", "applied_at")} AS vintage FROM {APPLICATIONS}))
    SELECT *, sum(defaults) OVER (PARTITION BY vintage ORDER BY months_on_book) / n cumulative_rate
    FROM (SELECT vintage,
                 date_diff('month', month_start, {period_start_sql("month", "reported_at")})::INT
                     AS months_on_book,
                 n, count(*) AS defaults
          FROM cohorts JOIN {LATEST_REPORTS} USING (application_id)
          WHERE defaulted = 1 GROUP BY ALL)"""

CHAMPION_LIFT = f"""
    WITH matured AS {MATURED_SCORES},
    paired AS (
        SELECT m.model_id, c.application_id, c.defaulted, c.score AS champion, b.score AS baseline
        FROM model_inventory m JOIN matured c USING (model_id)
        JOIN matured b ON b.model_id = m.baseline_id AND b.application_id = c.application_id),
    placed AS (
        SELECT x.model_id, x.defaulted,
               avg(1 + sign(x.champion - y.champion) * (x.defaulted - y.defaulted)) / 2 AS champion,
               avg(1 + sign(x.baseline - y.baseline) * (x.defaulted - y.defaulted)) / 2 AS baseline
        FROM paired x JOIN paired y ON x.model_id = y.model_id AND x.defaulted <> y.defaulted
        GROUP BY x.model_id, x.defaulted, x.application_id),
    tested AS (
        SELECT model_id, avg(champion) AS champion_auc, avg(baseline) AS baseline_auc,
               champion_auc - baseline_auc AS lift, sqrt(sum(variance)) AS std_error
        FROM (SELECT model_id, avg(champion) AS champion, avg(baseline) AS baseline,
                     var_samp(champion - baseline) / count(*) AS variance
              FROM placed GROUP BY model_id, defaulted)
        GROUP BY model_id HAVING count(variance) = 2)
    SELECT *, coalesce(abs(lift) > 1.96 * std_error, false) AS significant,
           coalesce(lift >= 0.03, false) AS justified
    FROM (SELECT model_id, baseline_id, count(defaulted) AS n, count(*) FILTER (defaulted = 1) AS defaulters
          FROM model_inventory LEFT JOIN paired USING (model_id) WHERE baseline_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN tested USING (model_id)"""

# The isotonic steps are the edges of the lower convex hull of the cumulative defaults, found one vertex at a time.
ISOTONIC_SCORES = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT model_id, score, (sum(count(*)) OVER up)::BIGINT AS n, (sum(sum(defaulted)) OVER up)::BIGINT AS bad
        FROM {MATURED_SCORES} GROUP BY model_id, score WINDOW up AS (PARTITION BY model_id ORDER BY score)),
    steps(model_id, n, bad, score_low, value) AS (
        SELECT DISTINCT model_id, 0::BIGINT, 0::BIGINT, NULL::DOUBLE, NULL::DOUBLE FROM points
        UNION ALL
        SELECT model_id, p.n, p.bad, IF(s.n = 0, -1, min(score) OVER (PARTITION BY model_id)),
               (p.bad - s.bad) / (p.n - s.n) AS rate
        FROM steps s JOIN points p USING (model_id) WHERE p.n > s.n
        QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY rate, p.n DESC) = 1)
    SELECT application_id, live.model_id, score, defaulted IS NOT NULL AND scored_at < {MATURITY_CUTOFF_SQL} AS in_fit,
           value AS calibrated_score
    FROM {LIVE_SCORES} live LEFT JOIN {LABELS} USING (application_id)
    ASOF LEFT JOIN (FROM steps WHERE n > 0) s ON live.model_id = s.model_id AND score >= score_low"""

CENSORED_CONCORDANCE = f"""
    WITH spells AS (
        SELECT model_id, quarter_start, score, coalesce(defaulted, 0) AS bad,
               {period_start_sql("month", "IF(defaulted = 1, reported_at, as_of)")} AS last_month,
               least(greatest(date_diff('month', month_start, last_month), 0), 24) AS spell
        FROM (SELECT *, (SELECT max(reported_at) FROM outcome_reports) AS as_of FROM {LIVE_SCORES})
        LEFT JOIN {LATEST_REPORTS} USING (application_id)
        WHERE scored_at <= as_of AND (report_id IS NULL OR defaulted IS NOT NULL)),
    cohorts AS (
        SELECT model_id, quarter_start, sum(ended)::BIGINT AS n, sum(bads)::BIGINT AS defaulters,
               max(spell)::INT AS months, 1 - product(1 - bads / at_risk) AS default_rate
        FROM (SELECT model_id, quarter_start, spell, count(*) AS ended, sum(bad) AS bads,
                     sum(count(*)) OVER (PARTITION BY model_id, quarter_start ORDER BY spell DESC) AS at_risk
              FROM spells GROUP BY model_id, quarter_start, spell)
        GROUP BY ALL),
    compared AS (
        SELECT model_id, quarter_start, count(*) AS pairs, avg(1 + sign(x.score - y.score)) / 2 AS concordance
        FROM spells x JOIN spells y USING (model_id, quarter_start)
        WHERE x.bad = 1 AND (y.spell > x.spell OR (y.spell = x.spell AND y.bad = 0)) GROUP BY ALL)
    SELECT cohorts.*, coalesce(pairs, 0)::DOUBLE AS pairs, concordance
    FROM cohorts LEFT JOIN compared USING (model_id, quarter_start)"""
