"""Schemas, readers and shared views for the lender's Parquet tables.

The feeds have at-least-once delivery, so they can contain duplicates. Rows with the same key are identical,
so the views deduplicate with ``distinct``, which combines duplicates map-side before the shuffle.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions.periods import month_start
from scorewarden.operators.outcomes import get_current_labels

# Defaults are reported immediately but non-defaults only after two years, so later cohorts are biased.
MATURITY_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)

# Excludes NULL, NaN and error codes such as -1 or 999.
VALID_SCORE_FILTER = "score BETWEEN 0 AND 1"

BACKTEST_SPLITS = ("train", "validation")

_FEATURES = """
    utilization double, age int, late_30_59 int, debt_ratio double, income double, open_lines int,
    late_90 int, estate_loans int, late_60_89 int, dependents int"""

SCHEMAS = {
    "borrowers": f"""
        borrower_id bigint, defaulted int, {_FEATURES}, portfolio string, branch_id bigint""",
    "borrower_files": """
        line_id bigint, file_name string, labelled boolean, line_no int, raw_line string""",
    "backtest_scores": "borrower_id bigint, model_id bigint, split string, score double",
    "applications": f"""
        application_id bigint, applied_at timestamp, received_at timestamp, {_FEATURES},
        portfolio string, branch_id bigint""",
    "score_log": """
        application_id bigint, model_id bigint, branch_id bigint, scored_at timestamp,
        received_at timestamp, score double""",
    "outcome_reports": """
        report_id bigint, application_id bigint, reported_at timestamp, received_at timestamp,
        defaulted int""",
    "credit_decisions": """
        decision_id bigint, application_id bigint, model_id bigint, decided_at timestamp,
        model_decision string, final_decision string, note string""",
    "model_inventory": """
        model_id bigint, model_name string, portfolio string, model_role string,
        baseline_id bigint, blind_id bigint""",
    "model_reviews": """
        review_id bigint, model_id bigint, reviewed_at timestamp, materiality int, regulatory int,
        operational int, complexity int,
        findings array<struct<category string, risk string, evidence string, severity string,
                              mitigant string>>""",
    "feature_specs": """
        feature string, feature_no bigint, lower_cap double, upper_cap double, fill_value double,
        power_lambda double, power_mean double, power_scale double, linear_weight double,
        linear_pivot double""",
    "segment_centres": "segment_id bigint, centre array<double>, stored_woe double",
    "boosted_trees": """
        tree_id bigint,
        nodes array<struct<term string, threshold double, left_node int, right_node int,
                           leaf_value double, cover bigint>>""",
}


class Tables:
    """Reader for the tables in a directory, each a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def files(self, name: str) -> DataFrame:
        """List the path, size and modification time of a table's files without opening them."""
        files_df = self.spark.read.format("binaryFile").load(
            f"{self.data_dir}/{name}.parquet"
        )
        return files_df.select("_metadata.*")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream.

        The glob allows the source to be a single file. It would also mask an invalid path, so the
        declared schema is taken from ``read``, which fails if the path does not exist.
        """
        reader = self.spark.readStream.schema(self.read(name).schema)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def borrowers(self) -> DataFrame:
        """Return the labelled development sample."""
        return self.read("borrowers")

    def applications(self, *columns: str) -> DataFrame:
        """Return deduplicated live applications with their ID and the requested columns."""
        return self.read("applications").select("application_id", *columns).distinct()

    def monthly_applications(self, *columns: str) -> DataFrame:
        """Return ``applications`` with a ``month_start`` column derived from ``applied_at``."""
        applications_df = self.applications("applied_at", *columns)
        return applications_df.withColumn("month_start", month_start("applied_at"))

    def matured_applications(self, *columns: str, before: datetime) -> DataFrame:
        """Return the labelled applications submitted ``before`` a cutoff."""
        matured_df = self.applications("applied_at", *columns).filter(
            F.col("applied_at") < before
        )
        return matured_df.join(self.labels(), "application_id")

    def labels(self) -> DataFrame:
        """Return the current label of each labelled application."""
        return get_current_labels(self.read("outcome_reports"))

    def samples(self, *columns: str) -> DataFrame:
        """Return the borrowers in each model's train and validation ``split``, regardless of score validity."""
        samples_df = self.read("backtest_scores").filter(
            F.col("split").isin(*BACKTEST_SPLITS)
        )
        return self._with_borrowers(samples_df.drop("score").distinct(), columns)

    def submitted_scores(self, splits: tuple[str, ...] = ("validation",)) -> DataFrame:
        """Return the valid backtest scores for the given splits, including those of deleted borrowers."""
        scores_df = self.read("backtest_scores").filter(F.col("split").isin(*splits))
        return scores_df.filter(VALID_SCORE_FILTER).distinct()

    def backtest(
        self, *columns: str, splits: tuple[str, ...] = ("validation",)
    ) -> DataFrame:
        """Inner join ``submitted_scores`` to borrowers, adding the label and the requested columns."""
        return self._with_borrowers(self.submitted_scores(splits), (LABEL, *columns))

    def live_scores(self, *columns: str) -> DataFrame:
        """Return valid, deduplicated live scores with their keys, timestamp and the requested columns."""
        scores_df = self.read("score_log").filter(VALID_SCORE_FILTER)
        return scores_df.select(
            "application_id", "model_id", "scored_at", "score", *columns
        ).distinct()

    def matured_scores(self, *columns: str, before: datetime) -> DataFrame:
        """Return the labelled ``live_scores`` produced ``before`` a cutoff."""
        matured_df = self.live_scores(*columns).filter(F.col("scored_at") < before)
        return matured_df.join(self.labels(), "application_id")

    def champions(self) -> DataFrame:
        """Return the ``model_id`` and ``baseline_id`` of every model that has a baseline."""
        models_df = self.read("model_inventory")
        return models_df.filter("baseline_id IS NOT NULL").select(
            "model_id", "baseline_id"
        )

    def blind_variants(self) -> DataFrame:
        """Return the ``model_id`` and ``blind_id`` of every model that has an age-blind variant."""
        models_df = self.read("model_inventory")
        return models_df.filter("blind_id IS NOT NULL").select("model_id", "blind_id")

    def decisions(self, *columns: str) -> DataFrame:
        """Return deduplicated credit decisions with the model ID, model and final decisions, and requested columns."""
        base_columns = (
            "decision_id",
            "model_id",
            "decided_at",
            "model_decision",
            "final_decision",
        )
        return self.read("credit_decisions").select(*base_columns, *columns).distinct()

    def _with_borrowers(self, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return df.join(self.borrowers().select("borrower_id", *columns), "borrower_id")
