"""Roll-ups over the model inventory: risk tiers, findings, the control checklist and summaries.

Models are keyed by ``model_id``. The champions table maps each champion to its ``baseline_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import lookup, round_half_even
from scorewarden.operators.fairness import MIN_IMPACT_RATIO, violates_four_fifths_rule
from scorewarden.operators.frames import latest, add_rank
from scorewarden.operators.metrics import MAX_AUC_GAP
from scorewarden.operators.stability import MONITOR_PSI

# Risk scorecard: maximum points per dimension, and the minimum totals for tiers 1 and 2.
MAX_POINTS = {"materiality": 30, "regulatory": 30, "operational": 10, "complexity": 30}
TIER_1_POINTS = 80
TIER_2_POINTS = 50

SEVERITY_LEVELS = {"high": 3, "medium": 2, "low": 1}

# Pass criteria for the automated controls, as worded in the checklist.
CONTROL_STANDARDS = {
    "benchmarking": "The champion's AUC is above its baseline's",
    "outcomes": f"Train and validation AUC differ by at most {MAX_AUC_GAP}",
    "monitoring": f"Every input's PSI is below {MONITOR_PSI}",
    "fair_lending": f"No age band's impact ratio is below {MIN_IMPACT_RATIO}",
}

# Controls that require manual attestation.
ATTESTED_STANDARDS = {
    "purpose_scope": "The model's purpose and scope of use are documented",
    "data_quality": "The data is fit for that purpose",
    "governance": "Ownership, approval and oversight are in place",
}

_REVIEW_ORDER = ("reviewed_at", "review_id")
_MAX_LISTED_DRIFT_FEATURES = 3


def assign_risk_tiers(inventory: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each model's points and share per dimension, total and ``tier`` from its latest valid review."""
    in_range = " AND ".join(
        f"{name} BETWEEN 0 AND {max_points}" for name, max_points in MAX_POINTS.items()
    )
    valid_reviews = reviews.filter(in_range).select(
        "model_id", *_REVIEW_ORDER, *MAX_POINTS
    )
    total = F.expr(" + ".join(MAX_POINTS))
    tier = (
        F.when(total >= TIER_1_POINTS, 1)
        .when(total >= TIER_2_POINTS, 2)
        .when(total >= 0, 3)
    )
    return (
        inventory.select("model_id")
        .join(latest(valid_reviews, ["model_id"], _REVIEW_ORDER), "model_id", "left")
        .select(
            "model_id",
            "review_id",
            *MAX_POINTS,
            *(
                (F.col(name) / max_points).alias(f"{name}_share")
                for name, max_points in MAX_POINTS.items()
            ),
            total.alias("total_points"),
            tier.alias("tier"),
        )
    )


def scorecard(tiers: DataFrame) -> DataFrame:
    """Unpivot the output of ``assign_risk_tiers`` to one row per model and dimension."""
    dimension_structs = (
        sql.struct(
            {
                "dimension": sql.string(name),
                "max_points": str(max_points),
                "points": name,
                "share": f"{name}_share",
            }
        )
        for name, max_points in MAX_POINTS.items()
    )
    return tiers.select(
        "model_id",
        F.inline(F.expr(sql.array(dimension_structs))),
        "total_points",
        "tier",
    )


def get_open_findings(reviews: DataFrame) -> DataFrame:
    """Return the findings from each model's latest review, with a ``severity_level`` of 3, 2, 1 or NULL."""
    latest_reviews = latest(
        reviews.select("model_id", *_REVIEW_ORDER), ["model_id"], _REVIEW_ORDER
    )
    return (
        reviews.join(latest_reviews, "review_id", "left_semi")
        .select("model_id", "review_id", F.posexplode("findings").alias("i", "finding"))
        .filter("finding IS NOT NULL")
        .selectExpr("model_id", "review_id", "i + 1 AS finding_no", "finding.*")
        .withColumn("severity_level", F.lower(F.trim("severity")))
        .withColumn("severity_level", lookup("severity_level", SEVERITY_LEVELS))
    )


def count_findings_by_severity(findings: DataFrame) -> DataFrame:
    """Count the findings from ``get_open_findings`` per model, category and severity."""
    level = F.col("severity_level")
    return findings.groupBy("model_id", "category").agg(
        F.count("*").alias("n"),
        *(
            F.count_if(level == rank).alias(f"n_{name}")
            for name, rank in SEVERITY_LEVELS.items()
        ),
        F.count_if(level.isNull()).alias("n_unrated"),
        F.max(level).alias("max_severity"),
    )


def champion_evidence(
    champions: DataFrame,
    benchmark: DataFrame,
    stability: DataFrame,
    fairness: DataFrame,
    inputs: Sequence[str],
) -> DataFrame:
    """Aggregate the benchmark, stability and fairness tables to one row per champion.

    ``min_dir`` is the minimum across the champion and its baseline, since either could be used for lending
    decisions. ``min_dir_model`` identifies the model with that minimum.
    """
    rounded_psi = round_half_even("psi")
    position = F.array_position(F.lit(list(inputs)), F.col("feature"))
    drifted_feature = F.when(
        rounded_psi > MONITOR_PSI, F.struct(-rounded_psi, position, "feature")
    )
    drift = stability.groupBy("model_id").agg(
        F.max("psi").alias("max_psi"),
        F.sort_array(F.collect_list(drifted_feature))["feature"].alias("drifted"),
    )
    min_dir_struct = F.min(
        F.when(F.col("dir").isNotNull(), F.struct("dir", "model_id"))
    ).alias("lowest")
    metrics = benchmark.select("model_id", "auc", "ks", "gini", "auc_gap").join(
        fairness.groupBy("model_id").agg(min_dir_struct), "model_id", "left"
    )
    baselines = metrics.toDF(
        "baseline_id", *(f"baseline_{name}" for name in metrics.columns[1:])
    )
    return (
        champions.join(metrics, "model_id", "left")
        .join(drift, "model_id", "left")
        .join(baselines, "baseline_id", "left")
        .withColumns(
            {
                "drifted": F.coalesce("drifted", F.array()),
                "min_dir": F.least("lowest", "baseline_lowest")["dir"],
                "min_dir_model": F.least("lowest", "baseline_lowest")["model_id"],
            }
        )
        .drop("lowest", "baseline_lowest")
    )


def control_checklist(evidence: DataFrame) -> DataFrame:
    """Evaluate the four automated controls on ``champion_evidence``. Missing evidence gets status 'Review'."""

    def evaluate_control(
        name: str, metric: Column, pass_condition: Column, failure_status: str
    ) -> Column:
        status = (
            F.when(metric.isNull(), "Review")
            .when(pass_condition, "Pass")
            .otherwise(failure_status)
        )
        return F.struct(
            F.lit(name).alias("control"),
            metric.alias("evidence"),
            status.alias("status"),
        )

    lift = round_half_even(F.expr("auc - baseline_auc"))
    controls = F.array(
        evaluate_control("benchmarking", lift, lift > 0, "Review"),
        evaluate_control(
            "outcomes", F.col("auc_gap"), F.abs("auc_gap") <= MAX_AUC_GAP, "Review"
        ),
        evaluate_control(
            "monitoring", F.col("max_psi"), F.col("max_psi") < MONITOR_PSI, "Monitor"
        ),
        evaluate_control(
            "fair_lending",
            F.col("min_dir"),
            ~violates_four_fifths_rule("min_dir"),
            "Issue",
        ),
    )
    checklist = evidence.select("model_id", F.inline(controls))
    return checklist.withColumn("standard", lookup("control", CONTROL_STANDARDS))


def build_full_checklist(evidence: DataFrame, attestations: DataFrame) -> DataFrame:
    """Combine ``control_checklist`` with the three ``attested`` controls, whose status defaults to 'Review'.

    ``attestations`` provides a ``status`` and a ``statement`` per ``model_id`` and ``control``.
    """
    keys = ["model_id", "control"]
    attested = (
        evidence.select(
            "model_id", F.explode(F.lit(list(ATTESTED_STANDARDS))).alias("control")
        )
        .join(
            _deduplicate_strict(attestations, keys, "status", "statement"), keys, "left"
        )
        .fillna({"status": "Review"})
        .withColumn("standard", lookup("control", ATTESTED_STANDARDS))
    )
    checklist = control_checklist(evidence).unionByName(
        attested, allowMissingColumns=True
    )
    return checklist.withColumn("attested", F.col("control").isin(*ATTESTED_STANDARDS))


def written_scorecard(tiers: DataFrame, justifications: DataFrame) -> DataFrame:
    """Return the ``scorecard`` joined to any ``justification`` given per ``model_id`` and ``dimension``."""
    keys = ["model_id", "dimension"]
    return scorecard(tiers).join(
        _deduplicate_strict(justifications, keys, "justification"), keys, "left"
    )


def build_validation_summary(evidence: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return one row per champion with champion and baseline performance, drift, fairness and risk tier."""
    ranking_metrics = ("auc", "ks", "gini")
    return evidence.join(tiers, "model_id", "left").select(
        "model_id",
        *ranking_metrics,
        *(f"baseline_{name}" for name in ranking_metrics),
        F.size("drifted").alias("drifted_inputs"),
        F.array_join(F.slice("drifted", 1, _MAX_LISTED_DRIFT_FEATURES), ", ").alias(
            "top_drifted"
        ),
        "min_dir",
        violates_four_fifths_rule("min_dir").alias("four_fifths_violated"),
        "total_points",
        "tier",
    )


def build_escalation_queue(models: DataFrame, triggers: Sequence[str]) -> DataFrame:
    """Rank models by how many boolean ``triggers`` are true, then by tier. NULL triggers count as false."""
    hit_count_expr = " + ".join(f"int({name})" for name in triggers)
    with_counts = models.fillna(False, list(triggers)).withColumn(
        "triggers_hit", F.expr(hit_count_expr)
    )
    return add_rank(
        with_counts, F.desc("triggers_hit"), F.asc_nulls_last("tier"), "model_id"
    )


def _deduplicate_strict(
    statements: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Drop exact duplicates from user-supplied statements. Raise ``ValueError`` if a key has conflicting rows."""
    deduplicated = statements.select(*keys, *columns).distinct()
    if (
        conflict := deduplicated.groupBy(*keys)
        .count()
        .filter("count > 1")
        .drop("count")
        .first()
    ):
        raise ValueError(f"conflicting statements for {conflict.asDict()}")
    return deduplicated
