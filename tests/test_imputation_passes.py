"""The imputer comparison does not recompute imputation on every training pass of the baseline model."""

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import functions as F

from scorewarden.models.imputers import fit_median_imputer
from scorewarden.plans import training


def test_train_rows_are_imputed_once_for_fitting_and_once_for_scoring(
    spark, small_dir, tmp_path, monkeypatch
):
    imputed_count = spark.sparkContext.accumulator(0)

    @F.arrow_udf("double")
    def count_rows(values: pa.Array) -> pa.Array:
        imputed_count.add(len(values))
        return values

    class RowCounter(Transformer):
        def _transform(self, dataset):
            return dataset.withColumn("income", count_rows("income"))

    def fit_counting_imputer(df, caps, *_):
        return PipelineModel([*fit_median_imputer(df, caps).stages, RowCounter()])

    monkeypatch.setattr(training, "fit_model_imputer", fit_counting_imputer)
    scores_df = training.imputation_comparison(spark, small_dir, tmp_path)
    assert (
        imputed_count.value
        == scores_df.count() + scores_df.filter("split = 'train'").count()
    )
