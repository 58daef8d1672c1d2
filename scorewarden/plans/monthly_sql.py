"""DuckDB SQL equivalent of the monthly monitoring history, recomputed over the full dataset."""

from scorewarden.plans.drift_sql import (
    DATA_QUALITY_BY_MONTH,
    PSI_BY_MONTH,
    SEGMENT_DRIFT,
)

MONITORING_HISTORY = f"""
    SELECT month_start, n, max_psi, worst_feature, quality_alerts, segment_alerts,
           CASE WHEN 'Re-validate' IN statuses THEN 'Re-validate'
                WHEN 'Alert' IN statuses OR quality_alerts + segment_alerts > 0 THEN 'Review'
                ELSE 'None' END AS next_step
    FROM (SELECT month_start, max(psi) AS max_psi, list(status) AS statuses,
                 first(feature ORDER BY psi DESC, feature_no) FILTER (psi IS NOT NULL) worst_feature
          FROM ({PSI_BY_MONTH}) JOIN feature_specs USING (feature) GROUP BY month_start)
    JOIN (SELECT month_start, n, (count(*) FILTER (alert))::INT AS quality_alerts
          FROM ({DATA_QUALITY_BY_MONTH}) GROUP BY month_start, n) USING (month_start)
    JOIN (SELECT month_start, (count(*) FILTER (status <> 'steady'))::INT AS segment_alerts
          FROM ({SEGMENT_DRIFT}) GROUP BY month_start) USING (month_start)"""
