"""DuckDB SQL fragments shared by the ``*_sql`` modules. Queries are parenthesised for use as subqueries.

The SQL implements the definitions as directly as possible and shares no code with the Spark jobs:
it sorts entire groups, traverses trees recursively and enumerates coalitions for Shapley values.
"""

FEATURES = [
    "utilization",
    "age",
    "late_30_59",
    "debt_ratio",
    "income",
    "open_lines",
    "late_90",
    "estate_loans",
    "late_60_89",
    "dependents",
]
INPUTS = [*FEATURES, "income_missing", "dependents_missing"]

AGE_BAND = "CASE WHEN age < 30 THEN 'young' WHEN age < 60 THEN 'middle' WHEN age >= 60 THEN 'senior' END"
MATURITY_CUTOFF_SQL = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

VALIDATION_STATUS = """
    CASE WHEN psi < 0.10 THEN 'Stable' WHEN psi < 0.25 THEN 'Monitor' ELSE 'Re-validate' END"""
MONITORING_STATUS = """
    CASE WHEN psi > 0.25 OR psi IS NULL THEN 'Re-validate' WHEN psi > 0.20 THEN 'Alert'
         ELSE 'OK' END"""


def period_start_sql(unit: str, timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the first day of its UTC period."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp})))::DATE"


def round_half_even_sql(expr: str, decimals: int = 4) -> str:
    """Build SQL that rounds an expression half to even (banker's rounding)."""
    return f"round_even(({expr})::DECIMAL(24, 12), {decimals})::DOUBLE"


APPLICATIONS = f"(SELECT DISTINCT *, {period_start_sql('month', 'applied_at')} AS month_start FROM applications)"

LATEST_REPORTS = """(
    SELECT application_id, report_id, reported_at, defaulted FROM outcome_reports
    QUALIFY row_number() OVER (
        PARTITION BY application_id ORDER BY reported_at DESC, report_id DESC) = 1)"""

LABELS = f"(SELECT application_id, defaulted FROM {LATEST_REPORTS} WHERE defaulted IS NOT NULL)"

SUBMITTED_SCORES = """(
    SELECT DISTINCT * FROM backtest_scores
    WHERE split IN ('train', 'validation') AND NOT isnan(score) AND score BETWEEN 0 AND 1)"""

BACKTEST = f"(SELECT *, {AGE_BAND} AS band FROM {SUBMITTED_SCORES} JOIN borrowers USING (borrower_id))"
VALIDATION = f"(SELECT * FROM {BACKTEST} WHERE split = 'validation')"

LIVE_SCORES = f"""(
    SELECT DISTINCT *, {period_start_sql('month', 'scored_at')} AS month_start,
           {period_start_sql('quarter', 'scored_at')} AS quarter_start
    FROM score_log WHERE NOT isnan(score) AND score BETWEEN 0 AND 1)"""

MATURED_SCORES = f"(SELECT * FROM {LIVE_SCORES} JOIN {LABELS} USING (application_id) WHERE scored_at < {MATURITY_CUTOFF_SQL})"


def unpivot_inputs_sql(relation: str, id_columns: str) -> str:
    """Build SQL that unpivots each input to a row with its ``raw`` value, capped ``value``, imputed ``x`` and spec."""
    value_exprs = [f"{name}::DOUBLE" for name in FEATURES]
    value_exprs += [
        f"coalesce(isnan({name}::DOUBLE), true)::DOUBLE"
        for name in ("income", "dependents")
    ]
    return f"""(
        SELECT * EXCLUDE (given), CASE WHEN NOT isnan(given) THEN given END AS raw,
               CASE WHEN raw < lower_cap THEN lower_cap WHEN raw > upper_cap THEN upper_cap
                    ELSE raw END AS value,
               coalesce(value, fill_value) AS x
        FROM (SELECT {id_columns}, unnest({INPUTS}) AS feature, unnest([{', '.join(value_exprs)}]) AS given
              FROM {relation})
        JOIN feature_specs USING (feature))"""


def unpivot_features_sql(relation: str, id_columns: str) -> str:
    """Build the ``unpivot_inputs_sql`` query without the two missing-value indicators."""
    return f"(SELECT * FROM {unpivot_inputs_sql(relation, id_columns)} WHERE feature NOT LIKE '%missing')"


def pivot_inputs_sql(value_expr: str) -> str:
    """Build aggregate expressions that pivot long-format rows into one column per input."""
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{name}') AS {name}" for name in INPUTS
    )


def transformed(inputs: str) -> str:
    """Build SQL that adds ``z``, the standardised Yeo-Johnson transform of ``x``, to ``unpivot_inputs_sql`` rows."""
    return f"""(
        SELECT *, (CASE WHEN x >= 0 AND power_lambda = 0 THEN ln(1 + x)
                        WHEN x >= 0 THEN (pow(1 + x, power_lambda) - 1) / power_lambda
                        WHEN power_lambda = 2 THEN -ln(1 - x)
                        ELSE -(pow(1 - x, 2 - power_lambda) - 1) / (2 - power_lambda) END
                   - power_mean) / power_scale AS z
        FROM {inputs})"""


def segmented(inputs: str, keys: str) -> str:
    """Build SQL that assigns each record the ``segment_id`` of its nearest centroid.

    The ``factors`` column holds the twelve ``z`` values, the segment's weight of evidence and a constant 1.
    """
    return f"""(
        SELECT {keys}, segment_id, zs || [stored_woe, 1] AS factors
        FROM (SELECT {keys}, zs, min((list_distance(zs, centre), segment_id))[2] AS segment_id
              FROM (SELECT {keys}, list(z ORDER BY feature_no) AS zs,
                           unnest((SELECT list(segment_centres) FROM segment_centres),
                                  max_depth := 2)
                    FROM {transformed(inputs)} GROUP BY {keys})
              GROUP BY ALL)
        JOIN segment_centres USING (segment_id))"""


BORROWER_FACTORS = segmented(
    unpivot_inputs_sql("borrowers", "borrower_id"), "borrower_id"
)
APPLICANT_FACTORS = segmented(
    unpivot_inputs_sql(APPLICATIONS, "application_id"), "application_id"
)

TERMS = """(
    WITH factors AS (SELECT feature AS name, feature_no AS i FROM feature_specs
                     UNION ALL SELECT 'woe', 13)
    SELECT row_number() OVER (ORDER BY j < 14, i, j)::INT AS term_no, *
    FROM (SELECT name AS term, i, 14 AS j FROM factors
          UNION ALL
          SELECT a.name || '*' || b.name, a.i, b.i FROM factors a JOIN factors b ON a.i <= b.i))"""

NODES = f"""(
    SELECT * FROM (SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node,
                          unnest(nodes, max_depth := 2) FROM boosted_trees)
    LEFT JOIN {TERMS} USING (term))"""

BASE_VALUE = f"""(
    SELECT sum(mean) FROM (SELECT sum(leaf_value * cover) / sum(cover) AS mean
                           FROM {NODES} WHERE term IS NULL GROUP BY tree_id))"""


def term_values(factors_sql: str) -> str:
    """Build SQL that explodes each record into one row per polynomial term, with its ``term_value``."""
    return f"""(
        SELECT * EXCLUDE (factors), factors[i] * factors[j] AS term_value
        FROM (SELECT *, unnest((SELECT list(terms) FROM {TERMS} terms), max_depth := 2)
              FROM {factors_sql}))"""


def tree_scores_sql(factors_sql: str) -> str:
    """Build SQL that adds the tree model's ``log_odds`` and ``score`` by traversing each tree to a leaf."""
    return f"""(
        WITH RECURSIVE
        tree_nodes AS MATERIALIZED {NODES},
        numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {factors_sql}),
        walk(row_no, tree_id, node) AS (
            SELECT row_no, unnest((SELECT list(tree_id) FROM boosted_trees)), 0 FROM numbered
            UNION ALL
            SELECT row_no, tree_id, IF(factors[i] * factors[j] <= threshold, left_node, right_node)
            FROM walk JOIN tree_nodes USING (tree_id, node) JOIN numbered USING (row_no)
            WHERE term IS NOT NULL)
        SELECT * EXCLUDE (row_no), 1 / (1 + exp(-log_odds)) AS score
        FROM numbered JOIN (
            SELECT row_no, sum(leaf_value::DECIMAL(18, 15))::DOUBLE AS log_odds
            FROM walk JOIN tree_nodes USING (tree_id, node) GROUP BY row_no) USING (row_no))"""


def percentiles_sql(values_sql: str, keys: str, percentiles: str) -> str:
    """Build SQL for the linearly interpolated ``quantile`` of ``value`` per group and percentile ``pct``."""
    return f"""(
        SELECT {keys}, pct, low + (high - low) * ((n - 1) * pct % 100) / 100 AS quantile
        FROM (SELECT {keys}, pct, n, min(value) AS low, max(value) AS high
              FROM (SELECT {keys}, value, unnest({percentiles}) AS pct,
                           count(*) OVER (PARTITION BY {keys}) AS n,
                           row_number() OVER (PARTITION BY {keys} ORDER BY value) - 1 AS position
                    FROM {values_sql} WHERE value IS NOT NULL)
              WHERE abs(position * 100 - (n - 1) * pct) < 100 GROUP BY ALL))"""


def decile_edges_sql(values_sql: str, keys: str) -> str:
    """Build SQL for each group's distinct decile edges, with a 1-based ``edge_no``."""
    return f"""(
        SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY edge)::INT AS edge_no, edge
        FROM (SELECT DISTINCT {keys}, quantile AS edge
              FROM {percentiles_sql(values_sql, keys, "range(0, 101, 10)")}))"""


def bin_shares_sql(
    expected_sql: str, actual_sql: str, keys: str, groups_sql: str
) -> str:
    """Build SQL for the expected and actual counts and shares per decile bin for each row of ``groups_sql``."""
    in_bin_condition = (
        "value >= bin_low AND (value < bin_high OR (value = bin_high AND is_last))"
    )
    return f"""(
        WITH expected AS {expected_sql}, groups AS {groups_sql},
        bins AS (
            SELECT {keys}, edge_no AS bin_no, edge AS bin_low, lead(edge) OVER edges AS bin_high,
                   lead(edge, 2) OVER edges IS NULL AS is_last
            FROM {decile_edges_sql("expected", keys)}
            WINDOW edges AS (PARTITION BY {keys} ORDER BY edge) QUALIFY bin_high IS NOT NULL),
        filled AS (
            SELECT bins.*, count(*) FILTER ({in_bin_condition}) AS expected_n
            FROM bins JOIN expected USING ({keys}) GROUP BY ALL),
        counted AS (
            SELECT groups AS group_key, bin_no, bin_low, bin_high, expected_n,
                   count(*) FILTER ({in_bin_condition}) AS actual_n
            FROM groups JOIN filled USING ({keys}) NATURAL LEFT JOIN {actual_sql} GROUP BY ALL)
        SELECT unnest(group_key), * EXCLUDE (group_key),
               IF(expected_n = 0, 0.0001, expected_n / sum(expected_n) OVER sample) expected_share,
               CASE WHEN actual_n > 0 THEN actual_n / sum(actual_n) OVER sample
                    WHEN sum(actual_n) OVER sample > 0 THEN 0.0001 END AS actual_share
        FROM counted WINDOW sample AS (PARTITION BY group_key))"""


def psi(
    expected_sql: str, actual_sql: str, keys: str, groups_sql: str, status_expr: str
) -> str:
    """Build SQL for the population stability index (``psi``) and ``status`` of each row of ``groups_sql``.

    Both samples must contain only key columns and ``value``.
    """
    return f"""(
        SELECT *, {status_expr} AS status FROM (
            SELECT groups.*, IF(count(bin_no) = 0, 0, sum(
                (actual_share - expected_share) * ln(actual_share / expected_share))) AS psi
            FROM {groups_sql} groups NATURAL LEFT JOIN {bin_shares_sql(expected_sql, actual_sql, keys, groups_sql)}
            GROUP BY ALL))"""


def score_points_sql(scores_sql: str, keys: str) -> str:
    """Build SQL for class counts per group and distinct score, with cumulative counts at or above it and totals."""
    return f"""(
        SELECT *, row_number() OVER down AS point_no,
               (sum(bad) OVER down)::BIGINT AS tp, (sum(good) OVER down)::BIGINT AS fp,
               (sum(bad) OVER whole)::BIGINT AS bads, (sum(good) OVER whole)::BIGINT AS goods
        FROM (SELECT {keys}, score, count(*) FILTER (defaulted = 1) AS bad,
                     count(*) FILTER (defaulted = 0) AS good FROM {scores_sql} GROUP BY ALL)
        WINDOW whole AS (PARTITION BY {keys}), down AS (PARTITION BY {keys} ORDER BY score DESC))"""


def metrics_sql(scores_sql: str, keys: str) -> str:
    """Build SQL for the unrounded AUC, KS, average precision, F2 and Brier score per group."""
    return f"""(
        SELECT {keys}, bads + goods AS n, bads AS defaulters,
               sum(bad * (goods - fp + good / 2)) / nullif(bads * goods, 0) AS auc,
               max(tp * goods - fp * bads) / nullif(bads * goods, 0) AS ks,
               IF(bads * goods > 0, sum(bad * tp / (tp + fp)) / bads, NULL) AS average_precision,
               coalesce(5 * sum(bad) FILTER (score >= 0.5)
                        / (4 * bads + sum(bad + good) FILTER (score >= 0.5)), 0) AS f2,
               sum(bad * (score - 1) ^ 2 + good * score ^ 2) / (bads + goods) AS brier
        FROM {score_points_sql(scores_sql, keys)} GROUP BY {keys}, bads, goods)"""
