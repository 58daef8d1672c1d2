"""DuckDB SQL equivalents of the performance jobs."""

from scorewarden.plans.shared_sql import (
    BACKTEST,
    VALIDATION,
    metrics_sql,
    round_half_even_sql,
    score_points_sql,
)

_POINTS = f"""(
    WITH points AS {score_points_sql(VALIDATION, "model_id")}
    SELECT model_id, point_no, score AS threshold, tp, fp, bads, goods FROM points
    UNION SELECT model_id, 0, NULL, 0, 0, bads, goods FROM points)"""

BENCHMARK_TABLE = f"""
    WITH figures AS {metrics_sql(BACKTEST, "model_id, split")}
    SELECT v.model_id, v.n, {round_half_even_sql("v.auc")} AS auc, {round_half_even_sql("v.ks")} AS ks,
           {round_half_even_sql("2 * v.auc - 1")} AS gini,
           {round_half_even_sql("v.average_precision")} AS average_precision, {round_half_even_sql("v.f2")} AS f2,
           {round_half_even_sql("v.brier")} AS brier, {round_half_even_sql("t.auc")} AS train_auc,
           {round_half_even_sql(f"t.auc - {round_half_even_sql('v.auc')}")} AS auc_gap
    FROM figures v LEFT JOIN figures t ON t.model_id = v.model_id AND t.split = 'train'
    WHERE v.split = 'validation'"""

ROC_CURVE = f"""
    SELECT model_id, point_no, threshold, tp, fp, tp / nullif(bads, 0) AS tpr,
           fp / nullif(goods, 0) AS fpr
    FROM {_POINTS}"""

PR_CURVE = f"""
    SELECT model_id, point_no, threshold, coalesce(tp / nullif(tp + fp, 0), 1) AS precision_rate,
           tp / bads AS recall_rate, bads / (bads + goods) AS prevalence
    FROM {_POINTS} WHERE bads > 0"""

KS_CUTOFF = f"""
    SELECT model_id, tp / bads - fp / goods AS ks, threshold, tp / bads AS tpr, fp / goods AS fpr
    FROM {_POINTS} WHERE bads > 0 AND goods > 0
    QUALIFY row_number() OVER (
        PARTITION BY model_id ORDER BY tp * goods - fp * bads DESC, threshold DESC NULLS FIRST) = 1"""

CONFUSION_MATRIX = f"""
    SELECT model_id, count(*) FILTER (score < 0.5 AND defaulted = 0) AS tn,
           count(*) FILTER (score >= 0.5 AND defaulted = 0) AS fp,
           count(*) FILTER (score < 0.5 AND defaulted = 1) AS fn,
           count(*) FILTER (score >= 0.5 AND defaulted = 1) AS tp,
           coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2
    FROM {VALIDATION} GROUP BY model_id"""

CALIBRATION_CURVE = f"""
    SELECT model_id, (1 + len([k FOR k IN range(1, 10) IF score > k / 10]))::INT AS bin_no,
           count(*) AS n, avg(score) AS mean_score, avg(defaulted) AS default_rate
    FROM {VALIDATION} GROUP BY 1, 2"""

COST_OPTIMAL_CUTOFF = f"""
    SELECT model_id, threshold, 10 * (bads - tp) + fp AS total_cost, bads - tp AS approved_bad,
           fp AS declined_good, 1 - (tp + fp) / (bads + goods) AS approval_rate
    FROM {_POINTS}
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY total_cost, approval_rate DESC) = 1"""

SCORE_DECILES = f"""
    WITH ranked AS (
        SELECT *, (2 * rank() OVER (PARTITION BY model_id ORDER BY score DESC) - 2
                   + count(*) OVER (PARTITION BY model_id, score))
                  * 5 // count(*) OVER (PARTITION BY model_id) + 1 AS decile
        FROM {VALIDATION})
    SELECT model_id, decile::INT AS decile, count(*) AS n, min(score) AS min_score,
           max(score) AS max_score, avg(defaulted) AS default_rate,
           sum(sum(defaulted)) OVER down
           / nullif(sum(sum(defaulted)) OVER (PARTITION BY model_id), 0) AS captured,
           coalesce(avg(defaulted) > lag(avg(defaulted)) OVER down, false) AS inversion
    FROM ranked GROUP BY model_id, ranked.decile
    WINDOW down AS (PARTITION BY model_id ORDER BY ranked.decile)"""
