"""DuckDB SQL equivalents of the monitoring streams' results after all input has been processed."""

from scorewarden.plans.drift_sql import SEGMENT_SIZES, applicant_psi_sql
from scorewarden.plans.live_sql import VALID_DECISIONS
from scorewarden.plans.shared_sql import (
    APPLICATIONS,
    MATURED_SCORES,
    MONITORING_STATUS,
    unpivot_features_sql,
    period_start_sql,
)

PSI_ALERTS = applicant_psi_sql(
    "portfolio, feature", "portfolio, month_start, feature", MONITORING_STATUS
)

DAILY_DATA_QUALITY = f"""
    SELECT {period_start_sql("day", "applied_at")} AS applied_on, feature, count(*) AS n,
           count(*) FILTER (epoch_us(received_at) - epoch_us(applied_at) > 86400e6) AS late_rows,
           count(*) - count(raw) AS missing_n, count(*) FILTER (raw <> value) AS cap_hits
    FROM {unpivot_features_sql(APPLICATIONS, "applied_at, received_at")} GROUP BY 1, 2"""

SEGMENT_MIX = f"""
    SELECT month_start, segment_id, n, n * base_total / nullif(base_n * total, 0) AS share_ratio,
           coalesce(share_ratio >= 2 OR share_ratio <= 0.5, n > 0) AS alert
    FROM {SEGMENT_SIZES}"""

SLIDING_OVERRIDE_RATE = f"""
    SELECT model_id, window_start, count(*) AS n, count(*) FILTER (advised <> decided) AS overrides,
           overrides / n AS override_rate, n >= 30 AND 100 * overrides > 8 * n AS unusual
    FROM (SELECT *, {period_start_sql("week", "decided_at")} - unnest([0, 7, 14, 21]) AS window_start
          FROM {VALID_DECISIONS})
    GROUP BY model_id, window_start"""

MONTHLY_ACTUAL_VS_PREDICTED = f"""
    SELECT model_id, month_start, count(*) AS n, count(*) FILTER (defaulted = 1) AS defaulters,
           avg(score) AS predicted_rate,
           abs(defaulters / n - predicted_rate) > predicted_rate / 10 AS recalibrate
    FROM {MATURED_SCORES} GROUP BY model_id, month_start"""
