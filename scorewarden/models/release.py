"""Load and apply a stored release: a tree model, a linear model and their shared preprocessing.

A release consists of three parameter tables. They are collected to the driver under explicit size limits
and converted to column expressions, so scoring needs no join or shuffle and supports streaming DataFrames.
"""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scorewarden.features import IMPUTED, INPUTS, Cap, Caps
from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import sigmoid
from scorewarden.operators.attribution import shap_values
from scorewarden.operators.cleaning import (
    FillValues,
    cap_outliers,
    impute_missing,
    add_missing_indicators,
)
from scorewarden.operators.frames import (
    collect_at_most,
    create_parameter_table,
    add_derived_columns,
)
from scorewarden.operators.metrics import DECISION_THRESHOLD
from scorewarden.operators.scaling import YeoJohnsonParams, yeo_johnson_transform
from scorewarden.operators.segments import Centres, encode_segments
from scorewarden.operators.terms import polynomial_terms
from scorewarden.operators.trees import TreeEnsemble, with_log_odds
from scorewarden.sources.batches import AppendTable
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables


class Release:
    """A model release whose components are loaded lazily.

    Raw rows pass through ``stored_inputs``, ``transformed``, ``segmented`` and ``with_tree_score``;
    each method also applies the preceding stages.
    """

    def __init__(
        self, tables: Tables, max_trees: int = 20_000, max_segments: int = 1000
    ):
        """Set the collection limits; loading fails if the release exceeds ``max_trees`` or ``max_segments``."""
        self._tables = tables
        self._max_trees = max_trees
        self._max_segments = max_segments

    @classmethod
    def current(cls, tables: Tables, release_dir: str | None) -> "Release":
        """Return the latest release published to ``release_dir``, or use ``tables`` if no directory is given."""
        if release_dir is None:
            return cls(tables)
        return ReleaseRegistry(
            Outputs(tables.spark, str(release_dir).rstrip("/"))
        ).current()

    @cached_property
    def inputs(self) -> list[str]:
        """The twelve input feature names, ordered by ``feature_no``."""
        return [spec.feature for spec in self._specs]

    @cached_property
    def caps(self) -> Caps:
        """The lower and upper caps for each input feature."""
        return {
            spec.feature: Cap(spec.lower_cap, spec.upper_cap) for spec in self._specs
        }

    @cached_property
    def fills(self) -> FillValues:
        """The imputation value for each input feature."""
        return {spec.feature: spec.fill_value for spec in self._specs}

    @cached_property
    def centres(self) -> Centres:
        """The segment centroids, keyed by segment ID."""
        return {segment.segment_id: segment.centre for segment in self._segments}

    @cached_property
    def terms(self) -> list[str]:
        """The polynomial terms: the transformed inputs and segment ``woe``, then all their pairwise products."""
        return polynomial_terms([*self.inputs, "woe"])

    @cached_property
    def ensemble(self) -> TreeEnsemble:
        """The boosted tree ensemble."""
        return TreeEnsemble.load(
            self._tables.read("boosted_trees"), self.terms, self._max_trees
        )

    def monitoring_folder(self, outputs: Outputs, segments: bool = True) -> Outputs:
        """Return the subfolder for a monitor's baseline and counts, named by a hash of the parameters they use.

        A release with different parameters gets a separate history instead of appending to an earlier one.
        """
        parameters = [
            tuple(row) for row in (*self._specs, *(self._segments if segments else ()))
        ]
        digest = hashlib.sha256(repr(parameters).encode()).hexdigest()[:12]
        return Outputs(outputs.spark, outputs.path(f"release-{digest}"))

    def stored_inputs(self, df: DataFrame) -> DataFrame:
        """Add missing-value indicators, cap outliers and impute missing values."""
        return impute_missing(
            cap_outliers(add_missing_indicators(df, IMPUTED), self.caps), self.fills
        )

    def transformed(self, df: DataFrame) -> DataFrame:
        """Replace the input features with their standardised Yeo-Johnson transforms."""
        return self._transform(self.stored_inputs(df))

    def segmented(self, df: DataFrame) -> DataFrame:
        """Add ``segment_id``, ``squared_distance`` and ``woe``, so all polynomial terms can be computed."""
        return self._segment(self.transformed(df))

    def with_tree_score(self, df: DataFrame) -> DataFrame:
        """Add the tree model's ``log_odds``, ``tree_score`` and 0/1 ``predicted_default``."""
        return self._score(self.segmented(df))

    def with_both_scores(self, df: DataFrame) -> DataFrame:
        """Add the ``with_tree_score`` columns and the linear model's ``linear_score``."""
        log_odds_sql = " + ".join(
            f"{sql.double(spec.linear_weight)} * "
            f"({sql.quoted(spec.feature)} - {sql.double(spec.linear_pivot)})"
            for spec in self._specs
        )
        inputs = self.stored_inputs(df).withColumn(
            "linear_score", sigmoid(F.expr(log_odds_sql))
        )
        return self.scored_inputs(inputs)

    def rescore(self, inputs: DataFrame) -> DataFrame:
        """Add the tree model's ``score`` to the output of ``stored_inputs`` without reapplying the caps."""
        return add_derived_columns(
            inputs, self.scored_inputs, score=F.col("tree_score")
        )

    def explain(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the tree model's ``shap_values`` for raw rows, along with ``keep_cols``."""
        return shap_values(self.segmented(df), self.ensemble, keep_cols)

    def scored_inputs(self, inputs: DataFrame) -> DataFrame:
        """Add the ``with_tree_score`` columns to rows already preprocessed by ``stored_inputs``."""
        return self._score(self._segment(self._transform(inputs)))

    def _transform(self, inputs: DataFrame) -> DataFrame:
        params = {
            s.feature: YeoJohnsonParams(s.power_lambda, s.power_mean, s.power_scale)
            for s in self._specs
        }
        return yeo_johnson_transform(inputs, params)

    def _segment(self, transformed_df: DataFrame) -> DataFrame:
        woe_by_segment = {
            segment.segment_id: segment.stored_woe for segment in self._segments
        }
        return encode_segments(
            transformed_df, self.inputs, self.centres, woe_by_segment
        )

    def _score(self, segmented_df: DataFrame) -> DataFrame:
        scored_df = with_log_odds(segmented_df, self.ensemble)
        score = sigmoid(F.col("log_odds"))
        prediction = (score >= DECISION_THRESHOLD).cast("int")
        return scored_df.withColumns(
            {"tree_score": score, "predicted_default": prediction}
        )

    @cached_property
    def _specs(self) -> list[Row]:
        specs = collect_at_most(self._tables.read("feature_specs"), len(INPUTS))
        return sorted(specs, key=lambda spec: spec.feature_no)

    @cached_property
    def _segments(self) -> list[Row]:
        return sorted(
            collect_at_most(self._tables.read("segment_centres"), self._max_segments)
        )


class ReleaseRegistry:
    """A registry of published releases, with one folder per version and a pointer to the current one.

    The pointer is written last and atomically, so readers never see a mix of tables from different training
    runs. An interrupted or rejected draft is overwritten by the next one.
    """

    _RECORD = "trees int, segments int"

    def __init__(self, outputs: Outputs):
        self._outputs, self._approved = outputs, AppendTable(
            outputs, "current", self._RECORD
        )

    def draft(self) -> tuple[int, Outputs]:
        """Return the version number and output folder for the next release."""
        version = next(self._approved.newest_first(), 0) + 1
        return version, Outputs(self._outputs.spark, self._folder(version))

    def make_current(self, version: int, num_trees: int, segments: int) -> None:
        """Promote a completed draft to current, recording its tree and segment counts as its load limits."""
        self._approved.append(
            version,
            create_parameter_table(
                self._outputs.spark, [(num_trees, segments)], self._RECORD
            ),
        )

    def current(self) -> Release:
        """Return the current release."""
        version = next(self._approved.newest_first(), None)
        if version is None:
            raise ValueError(f"no release has been published in {self._outputs.folder}")
        limits = self._approved.read_batches([version]).first()
        return Release(Tables(self._outputs.spark, self._folder(version)), *limits)

    def _folder(self, version: int) -> str:
        return self._outputs.path(f"releases/{version}")
