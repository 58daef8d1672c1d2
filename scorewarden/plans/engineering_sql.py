"""DuckDB SQL reference queries for the feature engineering jobs."""

from scorewarden.plans.shared_sql import (
    APPLICATIONS,
    BORROWER_FACTORS,
    pivot_inputs_sql,
    unpivot_inputs_sql,
    term_values,
    transformed,
)

_APPLICANT_INPUTS = unpivot_inputs_sql(APPLICATIONS, "application_id")

_WOE = """
    ln((count(*) FILTER (defaulted = 1) + 0.5) / (SELECT greatest(sum(defaulted), 1) FROM borrowers))
    - ln((count(*) FILTER (defaulted = 0) + 0.5)
         / (SELECT greatest(sum(1 - defaulted), 1) FROM borrowers))"""

STANDARDIZED_INPUTS = f"""
    SELECT application_id, {pivot_inputs_sql("(x - mean) / scale")}
    FROM {_APPLICANT_INPUTS}
    JOIN (SELECT feature, avg(x) AS mean, IF(min(x) = max(x), 1, stddev_pop(x)) AS scale
          FROM {unpivot_inputs_sql("borrowers", "borrower_id")} GROUP BY feature) USING (feature)
    GROUP BY application_id"""

TRANSFORMED_INPUTS = f"""
    SELECT application_id, {pivot_inputs_sql("z")}
    FROM {transformed(_APPLICANT_INPUTS)} GROUP BY application_id"""

SEGMENT_WOE = f"""
    SELECT segment_id, count(*) FILTER (defaulted = 1) AS defaulters,
           count(*) FILTER (defaulted = 0) AS non_defaulters, {_WOE} AS woe
    FROM segment_centres
    LEFT JOIN {BORROWER_FACTORS} USING (segment_id) LEFT JOIN borrowers USING (borrower_id)
    GROUP BY segment_id"""

BRANCH_WOE = f"""
    SELECT application_id, branch_id, coalesce(woe, 0) AS woe
    FROM {APPLICATIONS}
    LEFT JOIN (SELECT branch_id, {_WOE} AS woe FROM borrowers GROUP BY branch_id) USING (branch_id)"""

TERM_SUMMARY = f"""
    SELECT term_no, term, avg(term_value) AS mean, stddev_pop(term_value) AS std,
           min(term_value) AS min_value, max(term_value) AS max_value
    FROM {term_values(BORROWER_FACTORS)} GROUP BY term_no, term"""

TERM_SELECTION = f"""
    WITH deviations AS (
        SELECT term_no, term, defaulted, term_value, avg(term_value) OVER class AS class_mean,
               min(term_value) OVER class < max(term_value) OVER class AS varies,
               avg(term_value) OVER (PARTITION BY term_no) AS overall_mean
        FROM {term_values(BORROWER_FACTORS)} JOIN borrowers USING (borrower_id)
        WINDOW class AS (PARTITION BY term_no, defaulted)),
    scores AS (
        SELECT term_no, term,
               CASE WHEN count(DISTINCT defaulted) = 2 AND bool_or(varies)
                    THEN sum((class_mean - overall_mean) ^ 2)
                         / (sum((term_value - class_mean) ^ 2) / (count(*) - 2)) END AS f_score
        FROM deviations GROUP BY term_no, term)
    SELECT *, row_number() OVER (
                  ORDER BY printf('%.5e', f_score)::DOUBLE DESC NULLS LAST, term_no) <= 98 AS selected
    FROM scores"""
