"""DuckDB SQL equivalents of the fair-lending jobs."""

from scorewarden.plans.performance_sql import BENCHMARK_TABLE
from scorewarden.plans.shared_sql import (
    APPLICATIONS,
    AGE_BAND,
    LIVE_SCORES,
    VALIDATION,
    metrics_sql,
    percentiles_sql,
    round_half_even_sql,
)

_APPROVAL_DECISIONS = f"""(
    SELECT *, median(score) OVER (PARTITION BY model_id) AS threshold, score < threshold AS approved
    FROM {VALIDATION})"""

MEDIAN_APPROVAL = f"SELECT model_id, borrower_id, band, threshold, approved FROM {_APPROVAL_DECISIONS}"

FAIRNESS_TABLE = f"""
    WITH bands AS (
        SELECT model_id, band, n, {round_half_even_sql("defaulters / n")} AS default_rate,
               {round_half_even_sql("approvals / n")} AS approval_rate, {round_half_even_sql("auc")} AS auc
        FROM {metrics_sql(VALIDATION, "model_id, band")}
        JOIN (SELECT model_id, band, count(*) FILTER (approved) AS approvals
              FROM {_APPROVAL_DECISIONS} GROUP BY ALL) USING (model_id, band)
        WHERE n >= 30)
    SELECT * EXCLUDE (best), {round_half_even_sql("approval_rate / nullif(best, 0)")} AS dir,
           coalesce(dir < 0.8, false) AS flagged
    FROM (SELECT *, max(approval_rate) OVER (PARTITION BY model_id) AS best FROM bands)"""

MODEL_SUMMARY_METRICS = f"""(
    FROM ({BENCHMARK_TABLE})
    LEFT JOIN (SELECT model_id, min(dir) AS min_dir FROM ({FAIRNESS_TABLE}) GROUP BY model_id)
    USING (model_id))"""

ALTERNATIVE_VERDICT = f"""
    WITH figures AS {MODEL_SUMMARY_METRICS}
    SELECT m.model_id, m.blind_id, c.auc AS champion_auc, c.ks AS champion_ks,
           c.min_dir AS champion_min_dir, b.auc AS blind_auc, b.ks AS blind_ks,
           b.min_dir AS blind_min_dir, round(b.auc - c.auc, 4) AS auc_delta,
           round(b.min_dir - c.min_dir, 4) AS dir_delta,
           CASE WHEN auc_delta IS NULL OR dir_delta IS NULL THEN NULL
                WHEN dir_delta > 0 AND abs(auc_delta) < 0.02 THEN 'viable'
                ELSE 'trade-off' END AS verdict
    FROM model_inventory m
    LEFT JOIN figures c ON c.model_id = m.model_id LEFT JOIN figures b ON b.model_id = m.blind_id
    WHERE m.blind_id IS NOT NULL"""

FAIRNESS_PROPORTIONALITY = f"""
    SELECT model_id, count(*) FILTER (age < 30) AS n_young, count(*) FILTER (age >= 60) AS n_senior,
           CASE WHEN least(n_young, n_senior) >= 30
                THEN avg(approved::INT) FILTER (age >= 60)
                     / nullif(avg(approved::INT) FILTER (age < 30), 0) END AS approval_ratio,
           CASE WHEN least(n_young, n_senior) >= 30
                THEN avg(defaulted) FILTER (age < 30)
                     / nullif(avg(defaulted) FILTER (age >= 60), 0) END AS default_ratio,
           round(approval_ratio - default_ratio, 12) > 0 AS amplifies
    FROM {_APPROVAL_DECISIONS} GROUP BY model_id"""

_SCORE_DECILES = percentiles_sql(
    f"(SELECT model_id, score AS value FROM {VALIDATION})",
    "model_id",
    "range(10, 100, 10)",
)
CUTOFF_TRADEOFF = f"""
    SELECT model_id, pct::INT AS target_pct, quantile AS threshold,
           sum(approvals) / sum(n) AS approval_rate,
           sum(losses) / nullif(sum(approvals), 0) AS bad_rate,
           min(approvals / n) FILTER (n >= 30) / nullif(max(approvals / n) FILTER (n >= 30), 0)
               AS min_dir
    FROM (SELECT model_id, pct, quantile, band, count(*) AS n,
                 count(*) FILTER (score < quantile) AS approvals,
                 count(*) FILTER (score < quantile AND defaulted = 1) AS losses
          FROM {VALIDATION} JOIN {_SCORE_DECILES} USING (model_id) GROUP BY ALL)
    GROUP BY model_id, pct, quantile"""

FAIRNESS_BY_HALF_YEAR = f"""
    WITH decided AS (
        SELECT *, score < median(score) OVER (PARTITION BY model_id, half_start) AS approved
        FROM (SELECT model_id, score, {AGE_BAND} AS band,
                     make_date(year(quarter_start), IF(month(quarter_start) < 7, 1, 7), 1) half_start
              FROM {LIVE_SCORES} JOIN {APPLICATIONS} USING (application_id)))
    SELECT *, approval_rate / nullif(max(approval_rate) OVER (PARTITION BY model_id, half_start), 0)
                  AS dir,
           coalesce(round(dir, 12) < 0.8, false) AS flagged
    FROM (SELECT model_id, half_start, band, count(*) AS n, avg(approved::INT) AS approval_rate
          FROM decided WHERE band IS NOT NULL GROUP BY ALL HAVING n >= 30)"""

ALTERNATIVE_SUMMARY = f"SELECT model_id, auc, ks, min_dir FROM {MODEL_SUMMARY_METRICS}"

BLIND_SWAP_SETS = f"""
    WITH decided AS {_APPROVAL_DECISIONS}
    SELECT m.model_id, m.blind_id, c.band, count(*) AS n,
           count(*) FILTER (b.approved > c.approved) AS gained,
           count(*) FILTER (b.approved < c.approved) AS lost,
           avg(c.defaulted) FILTER (b.approved > c.approved) AS gained_default_rate,
           avg(c.defaulted) FILTER (b.approved < c.approved) AS lost_default_rate
    FROM model_inventory m JOIN decided c ON c.model_id = m.model_id
    JOIN decided b ON b.model_id = m.blind_id AND b.borrower_id = c.borrower_id
    GROUP BY ALL"""

CROSS_BAND_AUC = f"""
    WITH banded AS (SELECT model_id, band, defaulted, score FROM {VALIDATION} WHERE band IS NOT NULL),
    sizes AS (
        SELECT model_id, name, count(*) FILTER (band = name AND defaulted = 1) AS defaulters,
               count(*) FILTER (band = name AND defaulted = 0) AS payers
        FROM (SELECT *, unnest(['young', 'middle', 'senior']) AS name FROM banded) GROUP BY ALL),
    compared AS (
        SELECT model_id, a.band AS defaulter_band, b.band AS payer_band, avg((sign(a.score - b.score) + 1) / 2) AS auc
        FROM banded a JOIN banded b USING (model_id) WHERE a.defaulted = 1 AND b.defaulted = 0 GROUP BY ALL),
    swapped AS (SELECT model_id, payer_band AS defaulter_band, defaulter_band AS payer_band, auc FROM compared)
    SELECT model_id, defaulter_band, payer_band, defaulters, payers,
           defaulters * payers / nullif(sum(defaulters * payers) OVER (PARTITION BY model_id), 0) AS pair_share,
           compared.auc, compared.auc - swapped.auc AS gap
    FROM (SELECT model_id, a.name AS defaulter_band, b.name AS payer_band, a.defaulters, b.payers
          FROM sizes a JOIN sizes b USING (model_id))
    LEFT JOIN compared USING (model_id, defaulter_band, payer_band)
    LEFT JOIN swapped USING (model_id, defaulter_band, payer_band)"""
