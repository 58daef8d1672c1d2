"""DuckDB SQL equivalents of the intake jobs."""

from scorewarden.plans.shared_sql import (
    FEATURES,
    LABELS,
    LATEST_REPORTS,
    period_start_sql,
)

_TYPED_FEATURES = ", ".join(
    f"IF(accepted, fields[{field_index}], NULL)::DOUBLE AS {feature}"
    for field_index, feature in enumerate(FEATURES, start=3)
)

PARSED_BORROWER_LINES = rf"""
    WITH split AS (
        SELECT *, [nullif(nullif(trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' '), ''), 'NA')
                   FOR field IN string_split(regexp_replace(raw_line, '\r$', ''), ',')] AS fields
        FROM borrower_files WHERE line_no > 1),
    checked AS (
        SELECT *,
            list_position([regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           FOR field IN fields[3:]], false) AS no_number,
            list_position([field IS NULL OR coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
                           FOR field IN fields[3:]], false) AS too_large,
            CASE WHEN len(fields) <> 12 THEN 'the line does not have 12 fields'
                 WHEN NOT regexp_full_match(coalesce(fields[1], ''), '[0-9]{{1,18}}')
                     THEN 'borrower_id is not 1 to 18 digits'
                 WHEN labelled AND coalesce(fields[2], '') NOT IN ('0', '1')
                     THEN 'defaulted is not 0 or 1'
                 WHEN NOT labelled AND fields[2] IS NOT NULL
                     THEN 'defaulted is set in an unlabelled file'
                 WHEN no_number > 0 THEN {FEATURES}[no_number] || ' is not a number'
                 WHEN too_large > 0 THEN {FEATURES}[too_large] || ' is too large' END AS reason,
            reason IS NULL AS accepted
        FROM split)
    SELECT line_id, labelled, accepted, reason, IF(accepted, fields[1], NULL)::BIGINT AS borrower_id,
           IF(accepted, fields[2], NULL)::INT AS defaulted, {_TYPED_FEATURES}
    FROM checked"""

CURRENT_REPORTS = f"SELECT * FROM {LATEST_REPORTS}"

DISTINCT_DECISIONS = "SELECT DISTINCT * FROM credit_decisions"

SCORE_FEED_INTEGRITY = f"""
    SELECT model_id, {period_start_sql("month", "scored_at")} AS month_start,
           sum(copies)::BIGINT AS delivered, count(*) AS n,
           count(*) FILTER (score IS NULL OR isnan(score) OR score < 0 OR score > 1) invalid_scores,
           count(*) FILTER (epoch_us(received_at) - epoch_us(scored_at) > 86400e6) AS late_rows,
           count(*) FILTER (application_id NOT IN (SELECT application_id FROM applications))
               AS unknown_applications,
           count(defaulted) AS n_labelled
    FROM (SELECT *, count(*) AS copies FROM score_log GROUP BY ALL)
    LEFT JOIN {LABELS} USING (application_id)
    GROUP BY 1, 2"""
