"""DuckDB SQL for the expected results of the ingestion and scoring streams once all input is processed."""

from scorewarden.plans.intake_sql import PARSED_BORROWER_LINES
from scorewarden.plans.scoring_sql import APPLICATION_SCORES
from scorewarden.plans.shared_sql import APPLICATIONS

FILE_COUNTS = f"""
    SELECT file_name, count(*) FILTER (accepted) AS accepted_lines,
           count(*) FILTER (NOT accepted) AS rejected_lines,
           count(*) FILTER (accepted AND defaulted = 1) AS defaulters,
           count(*) FILTER (accepted AND income IS NULL) AS missing_income
    FROM borrower_files LEFT JOIN ({PARSED_BORROWER_LINES}) USING (line_id) GROUP BY file_name"""

SCORED_APPLICATIONS = f"""
    SELECT application_id, applied_at, segment_id, tree_score, predicted_default
    FROM ({APPLICATION_SCORES}) JOIN {APPLICATIONS} USING (application_id)"""
