"""Jobs that test models for disparate impact across age bands."""

from pyspark.sql import DataFrame, SparkSession

from scorewarden.features import AGE_BANDS
from scorewarden.functions.periods import half_start
from scorewarden.operators import cutoffs, fairness
from scorewarden.operators.cleaning import assign_bands
from scorewarden.operators.cross_auc import compute_cross_auc
from scorewarden.operators.frames import checkpoint
from scorewarden.operators.metrics import evaluate
from scorewarden.session import run_concurrently
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables

_MODEL_KEYS = ["model_id"]


def median_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve or decline every validation borrower, using each model's median score as the cutoff."""
    decisions = cutoffs.add_median_approval(
        _load_banded_validation_scores(Tables(spark, data_dir)), _MODEL_KEYS
    )
    return decisions.select("model_id", "borrower_id", "band", "threshold", "approved")


def fairness_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fairness metrics per model and age band, flagging violations of the four-fifths rule."""
    tables = Tables(spark, data_dir)
    band_metrics = fairness.fairness_table(
        _load_banded_validation_scores(tables), _MODEL_KEYS
    )
    outputs = Outputs.of_job(tables, "fairness_table", output_dir)
    return outputs.report("fairness_table", band_metrics, *_MODEL_KEYS, "band")


def alternative_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's AUC, KS and minimum disparate impact ratio to compare performance with fairness."""
    scored = _load_banded_validation_scores(Tables(spark, data_dir))
    model_metrics, band_metrics = run_concurrently(
        spark,
        lambda: evaluate(scored, _MODEL_KEYS),
        lambda: fairness.fairness_table(scored, _MODEL_KEYS),
    )
    return fairness.alternative_summary(model_metrics, band_metrics)


def alternative_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each champion's age-blind variant is a viable less discriminatory alternative."""
    summary = checkpoint(alternative_summary(spark, data_dir))
    return fairness.alternative_verdict(
        Tables(spark, data_dir).blind_variants(), summary
    )


def blind_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the borrowers per age band who would gain or lose approval under the age-blind variant."""
    tables = Tables(spark, data_dir)
    return fairness.compute_swap_sets(
        _load_banded_validation_scores(tables), tables.blind_variants(), "borrower_id"
    )


def fairness_proportionality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a model's young-to-senior approval gap exceeds the gap in observed default rates."""
    return fairness.check_proportionality(
        _load_banded_validation_scores(Tables(spark, data_dir)), _MODEL_KEYS
    )


def cross_band_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each model's validation AUC by defaulter and non-defaulter age band to locate ranking errors."""
    return compute_cross_auc(
        assign_bands(Tables(spark, data_dir).backtest("age")),
        _MODEL_KEYS,
        list(AGE_BANDS),
    )


def cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bad rate and disparate impact ratio at target approval rates of 10%, 20%, ..., 90%."""
    scored = _load_banded_validation_scores(Tables(spark, data_dir))
    return fairness.compute_cutoff_tradeoff(scored, _MODEL_KEYS, range(10, 100, 10))


def fairness_by_half_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test live scores for disparate impact per model and half-year."""
    tables = Tables(spark, data_dir)
    banded = assign_bands(
        tables.live_scores().join(tables.applications("age"), "application_id")
    )
    scores = banded.select(
        "model_id", half_start("scored_at").alias("half_start"), "band", "score"
    )
    return fairness.compute_approval_parity(
        checkpoint(scores), [*_MODEL_KEYS, "half_start"]
    )


def _load_banded_validation_scores(tables: Tables) -> DataFrame:
    """Load validation scores with label and age band, checkpointed because percentiles take several passes."""
    return checkpoint(assign_bands(tables.backtest("age")).drop("age", "split"))
