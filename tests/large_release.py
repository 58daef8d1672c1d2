"""Generate a release with any number of complete binary trees, using synthetic splits and leaf values."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from scorewarden.features import INPUTS
from scorewarden.models.release import ReleaseRegistry
from scorewarden.operators.terms import polynomial_terms
from scorewarden.operators.trees import Node
from scorewarden.sources.outputs import Outputs


def publish_generated_release(
    spark, data_dir: str, release_dir: str, trees: int, depth: int = 8
) -> None:
    """Publish random trees over all 104 terms, reusing the feature specs and segment centres in ``data_dir``."""
    rng = np.random.default_rng(0)
    num_splits = 2**depth - 1
    shape = trees, 2 * num_splits + 1
    cover = rng.integers(20, 800, shape)
    for node in reversed(range(num_splits)):
        cover[:, node] = cover[:, 2 * node + 1] + cover[:, 2 * node + 2]
    node_index = np.tile(np.arange(shape[1], dtype=np.int32), trees)
    is_leaf = node_index >= num_splits
    terms = pa.array(polynomial_terms([*INPUTS, "woe"]))
    columns = [
        terms.take(
            pa.array(rng.integers(len(terms), size=node_index.size), mask=is_leaf)
        ),
        pa.array(rng.normal(0, 0.7, node_index.size), mask=is_leaf),
        pa.array(2 * node_index + 1, mask=is_leaf),
        pa.array(2 * node_index + 2, mask=is_leaf),
        pa.array(rng.normal(-1 / trees, trees**-0.5, node_index.size), mask=~is_leaf),
        pa.array(cover.ravel()),
    ]
    nodes = pa.ListArray.from_arrays(
        np.arange(trees + 1) * shape[1],
        pa.StructArray.from_arrays(columns, Node._fields),
    )

    registry = ReleaseRegistry(Outputs(spark, str(release_dir)))
    version, draft = registry.draft()
    Path(draft.folder).mkdir(parents=True)
    pq.write_table(
        pa.table({"tree_id": range(trees), "nodes": nodes}),
        draft.path("boosted_trees.parquet"),
    )
    for name in ("feature_specs.parquet", "segment_centres.parquet"):
        shutil.copyfile(f"{data_dir}/{name}", draft.path(name))
    registry.make_current(version, trees, segments=11)
