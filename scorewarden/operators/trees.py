"""Represent decision tree ensembles over named terms and score rows with them."""

from collections.abc import Callable, Sequence
from functools import cached_property
from math import fsum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.functions import sqltext as sql
from scorewarden.kernels.arrays import column_products
from scorewarden.kernels.forest import Forest
from scorewarden.kernels.shapley import term_pairs
from scorewarden.operators.frames import add_large_expression
from scorewarden.operators.terms import pack_term_factors, term_formula

# Above this node count, planning, compiling and running a SQL expression is slower than traversing the trees.
MAX_FORMULA_NODES = 2000

# About four times the size of 5,000 complete trees of depth 8, or 400 MB as arrays.
MAX_NODES = 11_000_000


class Node(NamedTuple):
    """A tree node. Rows with ``term`` at most ``threshold`` go to the left child. Leaves have no term.

    Children are indices into the tree, and ``cover`` is the number of training rows that reached the node.
    """

    term: str | None
    threshold: float | None
    left_node: int | None
    right_node: int | None
    leaf_value: float | None
    cover: int


Tree = Sequence[Node]

_NODE_TYPES = (
    pa.string(),
    pa.float64(),
    pa.int32(),
    pa.int32(),
    pa.float64(),
    pa.int64(),
)
_TREE_TYPE = pa.list_(pa.struct(zip(Node._fields, _NODE_TYPES)))


class TreeEnsemble:
    """An ensemble of trees, each stored root first, whose leaf values sum to the log-odds of default.

    Nodes are stored in columnar form. Only small ensembles are converted to Python objects, for SQL generation.
    """

    def __init__(
        self, trees: Sequence[Tree] | pa.ListArray, known_terms: Sequence[str]
    ):
        self._trees = (
            trees if isinstance(trees, pa.Array) else pa.array(trees, _TREE_TYPE)
        )
        self._nodes = Node(*self._trees.flatten().flatten())
        self._known_terms = known_terms
        self.n_nodes = len(self._nodes.term)

    @classmethod
    def load(
        cls, trees_df: DataFrame, known_terms: Sequence[str], max_trees: int
    ) -> "TreeEnsemble":
        """Load from a table of ``tree_id`` and ``nodes``, raising if it exceeds ``max_trees`` or ``MAX_NODES``."""
        num_trees, num_nodes = trees_df.agg(
            F.count("*"), F.sum(F.size("nodes.cover"))
        ).first()
        if num_trees > max_trees or (num_nodes or 0) > MAX_NODES:
            raise ValueError(
                f"expected at most {max_trees} rows of trees, with at most {MAX_NODES} nodes"
            )
        return cls(
            trees_df.toArrow().sort_by("tree_id")["nodes"].combine_chunks(), known_terms
        )

    @cached_property
    def trees(self) -> list[Tree]:
        """Every tree as a list of its nodes."""
        return [[Node(**node) for node in tree] for tree in self._trees.to_pylist()]

    @cached_property
    def terms(self) -> list[str]:
        """The terms used in at least one split, in ``known_terms`` order."""
        return sorted(
            self._nodes.term.drop_null().unique().to_pylist(),
            key=self._known_terms.index,
        )

    @cached_property
    def pairs(self) -> np.ndarray:
        """Index pairs into ``terms`` for terms that share a decision path, plus each term paired with itself."""
        return term_pairs(self.forest, len(self.terms))

    @cached_property
    def base_value(self) -> float:
        """The mean log-odds of the training rows."""
        roots, *_, value, cover = self.forest
        return fsum(
            value * cover / np.repeat(cover[roots], np.diff(roots, append=self.n_nodes))
        )

    @cached_property
    def forest(self) -> Forest:
        """The trees as flat arrays, with terms encoded as indices into ``terms``."""
        tree_sizes, nodes = self._trees.value_lengths().to_numpy(), self._nodes
        nodes = nodes._replace(
            term=pc.index_in(nodes.term, pa.array(self.terms, pa.string()))
        )
        term, threshold, left, right, value, cover = (
            column.fill_null(0).to_numpy() for column in nodes
        )
        roots = np.cumsum(tree_sizes, dtype=np.int32) - tree_sizes
        is_leaf = nodes.term.is_null().to_numpy(zero_copy_only=False)
        children = (
            np.column_stack([left, right]) + np.repeat(roots, tree_sizes)[:, None]
        )
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        return Forest(roots, term, threshold, children, value * is_leaf, cover)

    @cached_property
    def in_tasks(self) -> Callable[[], Forest]:
        """An executor-side accessor for ``forest``, which is broadcast once and cached in each Python worker."""
        broadcast_arrays = SparkContext.getOrCreate().broadcast(tuple(self.forest))
        return lambda: Forest(*broadcast_arrays.value)


def with_log_odds(rows: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Add ``log_odds``. Trees are summed in a fixed order, so equal leaf values give identical doubles.

    Small ensembles are evaluated as a SQL expression in the JVM. Larger ones are traversed in NumPy, which
    uses the same summation order and so gives identical results.
    """
    if ensemble.terms and ensemble.n_nodes > MAX_FORMULA_NODES:
        return rows.withColumn(
            "log_odds", F.explode_outer(F.array(_log_odds_by_traversal(ensemble)))
        )
    tree_exprs = [_tree_to_sql(tree, tree[0]) for tree in ensemble.trees] or [
        sql.double(0)
    ]
    return add_large_expression(rows, "log_odds", _build_balanced_sum(tree_exprs))


def _tree_to_sql(tree: Tree, node: Node) -> str:
    if node.term is None:
        return sql.double(node.leaf_value)
    left_sql = _tree_to_sql(tree, tree[node.left_node])
    right_sql = _tree_to_sql(tree, tree[node.right_node])
    return f"IF({term_formula(node.term)} <= {sql.double(node.threshold)}, {left_sql}, {right_sql})"


def _build_balanced_sum(exprs: Sequence[str]) -> str:
    """Sum SQL expressions as a balanced binary tree; a chained sum's depth would grow linearly with ensemble size."""
    mid = len(exprs) // 2
    if mid == 0:
        return exprs[0]
    return f"({_build_balanced_sum(exprs[:mid])} + {_build_balanced_sum(exprs[mid:])})"


def _log_odds_by_traversal(ensemble: TreeEnsemble) -> Column:
    (input_struct, factor_indices), get_forest = (
        pack_term_factors(ensemble.terms),
        ensemble.in_tasks,
    )

    @F.arrow_udf("double")
    def log_odds(batch: pa.Array) -> pa.Array:
        return pa.array(get_forest().total(column_products(batch, factor_indices)))

    return log_odds(input_struct)
