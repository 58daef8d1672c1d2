"""Tests for ranking the champion's terms from stored SHAP values, which avoids a second copy on the executors."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from scorewarden.operators import attribution
from scorewarden.operators.trees import Node, TreeEnsemble
from tests.support import to_pandas


def test_trees_without_splits_have_no_term_effects(spark):
    ensemble = TreeEnsemble([[Node(None, None, None, None, 0.5, 3)]], [])
    shap_df = attribution.shap_arrays_to_structs(
        attribution.shap_values(spark.range(3), ensemble, ["id"]), ensemble
    )
    assert (
        attribution.compute_term_effects(
            attribution.shap_structs_to_arrays(shap_df, ensemble), ensemble
        ).count()
        == 0
    )
