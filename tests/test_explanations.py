"""Test attributions against the definition of Shapley values, and sensitivity on a known model."""

from itertools import combinations, permutations, product
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from scorewarden.operators import attribution, sensitivity
from scorewarden.operators.interactions import (
    summarize_interactions,
    interaction_values,
)
from scorewarden.operators.reasons import score_counterfactuals, get_feature_reasons
from scorewarden.operators.trees import Node, TreeEnsemble, with_log_odds
from tests.support import create_df_from_columns

TERMS = ["a", "b", "unused", "a*b", "b*b"]


def make_random_tree(rng, depth):
    nodes = []

    def build_subtree(depth, cover):
        node_index = len(nodes)
        nodes.append(Node(None, None, None, None, rng.normal(), cover))
        if depth > 0 and cover > 1:
            left_cover = int(rng.integers(1, cover))
            left = build_subtree(depth - 1, left_cover)
            right = build_subtree(depth - 2, cover - left_cover)
            term = str(rng.choice(["a", "b", "a*b", "b*b"]))
            nodes[node_index] = Node(
                term, float(rng.integers(-2, 3)), left, right, None, cover
            )
        return node_index

    build_subtree(depth, 100_000)
    return nodes


def expected_output(tree, node, known):
    if node.term is None:
        return node.leaf_value
    left = tree[node.left_node]
    right = tree[node.right_node]
    if node.term in known:
        return expected_output(
            tree, left if known[node.term] <= node.threshold else right, known
        )
    return (
        sum(
            expected_output(tree, child, known) * child.cover for child in (left, right)
        )
        / node.cover
    )


def shapley_by_permutations(ensemble, values):
    def predict(terms):
        known = {term: values[term] for term in terms}
        return sum(expected_output(tree, tree[0], known) for tree in ensemble.trees)

    orderings = list(permutations(ensemble.terms))
    return [
        np.mean(
            [
                predict(x[: x.index(term) + 1]) - predict(x[: x.index(term)])
                for x in orderings
            ]
        )
        for term in ensemble.terms
    ]


def test_attributions_match_shapley_values_including_thresholds_and_repeated_splits(
    spark,
):
    rng = np.random.default_rng(6)
    ensemble = TreeEnsemble(
        [make_random_tree(rng, depth) for depth in (0, 1, 4, 8)], TERMS
    )
    a, b = zip(*product([-2.0, -0.5, 0.0, 1.0, 2.5], repeat=2))
    scored_df = with_log_odds(create_df_from_columns(spark, a=a, b=b), ensemble)

    assert ensemble.terms == ["a", "b", "a*b", "b*b"]
    for row in attribution.shap_values(
        scored_df, ensemble, ["a", "b", "log_odds"]
    ).collect():
        assert row.term_values == [row.a, row.b, row.a * row.b, row.b * row.b]
        values = dict(zip(ensemble.terms, row.term_values))
        assert row.attributions == approx(
            shapley_by_permutations(ensemble, values), abs=1e-12
        )
        assert ensemble.base_value + sum(row.attributions) == approx(
            row.log_odds, abs=1e-12
        )


def interaction_by_subsets(ensemble, values, pair):
    def predict(terms):
        known = {term: values[term] for term in terms}
        return sum(expected_output(tree, tree[0], known) for tree in ensemble.trees)

    (term_a, term_b), other_terms = pair, [
        term for term in ensemble.terms if term not in pair
    ]
    return sum(
        (
            predict([*x, term_a, term_b])
            - predict([*x, term_a])
            - predict([*x, term_b])
            + predict(x)
        )
        * (
            factorial(size)
            * factorial(len(other_terms) - size)
            / factorial(len(other_terms) + 1)
            / 2
        )
        for size in range(len(other_terms) + 1)
        for x in combinations(other_terms, size)
    )


def test_interactions_match_subset_enumeration_and_sum_to_attributions_across_blocks(
    spark,
):
    rng = np.random.default_rng(7)
    ensemble = TreeEnsemble(
        [make_random_tree(rng, depth) for depth in (0, 1, *[7] * 50)], TERMS
    )
    df = create_df_from_columns(spark, a=[-2.0, 0.0, 1.0, 2.5], b=[1.0, -0.5, 1.0, 0.0])
    interactions = interaction_values(df, ensemble, ["a"]).collect()
    assert ensemble.n_nodes > 2048
    for row in attribution.shap_values(df, ensemble, ["a"]).collect():
        values = dict(zip(ensemble.terms, row.term_values))
        actual = {(x.term_a, x.term_b): x.value for x in interactions if x.a == row.a}
        for pair in combinations(ensemble.terms, 2):
            assert actual[pair] == approx(
                interaction_by_subsets(ensemble, values, pair), abs=1e-11
            )
        sums = [
            sum(value for pair, value in actual.items() if term in pair)
            for term in ensemble.terms
        ]
        assert (
            sums
            == approx(row.attributions, abs=1e-11)
            == shapley_by_permutations(ensemble, values)
        )

    for *pair, mean, mean_abs, max_abs in summarize_interactions(
        df, ensemble
    ).collect():
        effects = np.array(
            [x.value for x in interactions if [x.term_a, x.term_b] == pair]
        )
        assert [mean, mean_abs, max_abs] == approx(
            [effects.mean(), np.abs(effects).mean(), np.abs(effects).max()]
        )
    assert summarize_interactions(df.limit(0), ensemble).count() == 0


def make_stump(term, magnitude):
    leaves = (
        Node(None, None, None, None, value, 1) for value in (-magnitude, magnitude)
    )
    return [Node(term, 0.0, 1, 2, None, 2), *leaves]


def test_additive_terms_do_not_interact_and_too_many_terms_per_path_raises(spark):
    additive = TreeEnsemble([make_stump("a", 1.0), make_stump("b", 2.0)], TERMS)
    summary_df = summarize_interactions(
        create_df_from_columns(spark, a=[1.0], b=[-1.0]), additive
    )
    assert sorted(summary_df.collect()) == [("a", "a", 1, 1, 1), ("b", "b", -2, 2, 2)]
    names = [f"x{i}" for i in range(13)]
    chain = [
        x
        for i, name in enumerate(names)
        for x in (
            Node(name, 0.0, 2 * i + 1, 2 * i + 2, None, 14 - i),
            make_stump("", 0)[1],
        )
    ]
    with pytest.raises(ValueError, match="at most 12 different terms"):
        len(TreeEnsemble([[*chain, make_stump("", 0)[1]]], names).pairs)


def test_reasons_split_product_terms_evenly_include_missing_indicators_and_exclude_segment(
    spark,
):
    inputs = ["age", "income", "income_missing"]
    terms = ["age", "income_missing", "woe", "age*income", "income*woe"]
    ensemble = TreeEnsemble([make_stump(term, 1.0) for term in terms], terms)
    shap_df = create_df_from_columns(
        spark,
        attributions=[[-0.5, 0.25, 9.0, 2.0, 1.0]],
        age=[2.0],
        income=[5.0],
        income_missing=[1],
    )
    reasons_df = get_feature_reasons(shap_df, ensemble, ["age", "income"], 3)

    def add_scores(df):
        return df.withColumn("log_odds", F.expr("3 * income_missing - age")).withColumn(
            "tree_score", F.expr("log_odds")
        )

    counterfactuals_df = score_counterfactuals(
        add_scores(reasons_df), add_scores, inputs, {"age": 1.0, "income": 5.0}
    )
    actual_df = counterfactuals_df.select(
        "place", "feature", "attribution", "new_log_odds", "confirmed", "cleared"
    )
    assert sorted(actual_df.collect()) == [
        (1, "income", 1.75, -2, True, True),
        (2, "age", 0.5, 2, False, False),
    ]


def test_model_without_splits_has_no_attributions(spark):
    ensemble = TreeEnsemble([[Node(None, None, None, None, -2.0, 10)]], TERMS)
    shap_df = attribution.shap_values(create_df_from_columns(spark, a=[1.0]), ensemble)
    row = attribution.add_shap_breakdown(shap_df, ensemble).first()
    assert (row.log_odds, row.positive_sum, row.negative_sum, row.top_term) == (
        -2,
        0,
        0,
        None,
    )
    assert (
        summarize_interactions(create_df_from_columns(spark, a=[1.0]), ensemble).count()
        == 0
    )


def test_opposite_deltas_cancel_in_sensitivity_rank(spark):
    def add_score(df):
        return df.withColumn("score", F.expr("0.2 + opposite + steady / 10 + zero"))

    df = create_df_from_columns(
        spark, opposite=[0.1, -0.1], zero=[0.0, 0.0], steady=[2.0, 0.0]
    )
    ranking_df = sensitivity.sensitivity_rank(df, add_score, df.columns).orderBy(
        "place"
    )
    assert ranking_df.collect() == [
        ("steady", 0.01, -0.01, 0.01, 1),
        ("opposite", 0, 0, 0, 2),
        ("zero", 0, 0, 0, 3),
    ]
