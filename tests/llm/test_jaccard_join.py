"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewarden.llm import jaccard_join
from scorewarden.llm.components import connected_components
from scorewarden.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from scorewarden.llm.long_prefixes import lengthened_entries
from scorewarden.llm.prefixes import ShingleFrequencies, Similarity
from scorewarden.operators import frames
from scorewarden.session import run_concurrently
from tests.llm.support import sort_rows, make_edge_case_rows, generate_text, table
from tests.support import create_df_from_columns


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 140), st.sampled_from([30, 50, 80, 90, 100]), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_a_signature_after_positional_filtering(
    overlap, percent, seed
):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, 2**64, 100 * overlap // percent, np.uint64)
    split_index = rng.integers(overlap, len(tokens) + 1)
    sets = np.sort(tokens[:split_index]), np.sort(
        np.append(tokens[:overlap], tokens[split_index:])
    )
    frequencies = ShingleFrequencies(
        rng.choice([1, 50, 5000], 1024, p=rng.dirichlet([0.4] * 3)), 0
    )

    def filtered_signatures(token_set):
        signatures = Similarity(percent=percent).signatures(token_set, frequencies)
        return set(
            signatures.hashes[signatures.missed <= len(token_set) - overlap].tolist()
        )

    assert filtered_signatures(sets[0]) & filtered_signatures(sets[1])


def test_frequent_tokens_are_indexed_with_a_linear_number_of_combinations():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    rare, frequent = (
        Similarity().signatures(tokens, ShingleFrequencies(np.array([n]), 0)).hashes
        for n in (1, 5000)
    )
    assert len(rare) == 4001 and np.isin(rare, tokens).all()
    assert len(frequent) < 2 * len(tokens) and not np.isin(frequent, tokens).any()


@pytest.mark.parametrize("size", [150, 600, 900, 5000])
def test_pair_and_triple_signature_counts_are_comparable(size):
    sets = np.sort(np.random.default_rng(0).integers(0, 2**64, (20, size), np.uint64))
    pairs, triples = (
        sum(
            len(
                Similarity()
                .signatures(tokens, ShingleFrequencies(np.array([n]), 0))
                .hashes
            )
            for tokens in sets
        )
        for n in (50, 5000)
    )
    assert triples < 1.4 * pairs


def brute_force_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    components_df = connected_components(
        create_df_from_columns(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    ).rows
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, components_df.collect())) == sorted(
        x for x in expected.items() if x[0] != x[1]
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_corpus():
    near_duplicates = [
        apply_random_edits(generate_text(0, 110), i % 5, i) for i in range(170)
    ]
    without_original = [
        apply_random_edits(generate_text(2, 130), 2 + i % 2, i) for i in range(60)
    ]
    chain = [
        " ".join(generate_text(3, 200).split()[start : start + 90])
        for start in range(0, 60, 4)
    ]
    boilerplate = [
        f"{generate_text(4, 70)} {generate_text(100 + i, i)}" for i in range(50)
    ]
    unique_words = [f"w{i}" for i in range(102)]
    at_threshold = [" ".join(unique_words[:end]) for end in (102, 92, 82)]
    texts = [
        *near_duplicates,
        *without_original,
        *chain,
        *boilerplate,
        *at_threshold,
        "a b",
        "A\tb",
        "a b a b a",
        "b a b a",
    ]
    return [
        *zip(random.Random(1).sample(range(800), len(texts)), texts),
        *make_edge_case_rows(),
    ]


def brute_force_jaccard_join(rows, width, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )

    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_sets = sorted({entry for entry in sets if entry[0] is not None and entry[1]})
    pairs = combinations(valid_sets, 2)
    links = [
        (a, b)
        for (a, x), (b, y) in pairs
        if (100 + percent) * len(x & y) >= percent * (len(x) + len(y))
    ]
    return sets, links, brute_force_components(dict(sets), links)


@pytest.mark.parametrize("sets_per_part", [16, 512])
def test_groups_match_brute_force_with_and_without_salting(
    spark, monkeypatch, sets_per_part
):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_PART", sets_per_part)
    monkeypatch.setattr(jaccard_join, "_SETS_PER_TILE_SIDE", sets_per_part)
    sets, _, component_ids = brute_force_jaccard_join(make_corpus(), 3, 90)
    groups_df = similarity_groups(table(spark, make_corpus()), Similarity(3, 90))
    assert sort_rows(groups_df.collect()) == sort_rows(
        (i, len(shingles), component_ids[i]) for i, shingles in sets
    )


def test_groups_match_brute_force_when_only_the_largest_groups_can_be_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(frames, "HOT_GROUPS", 2)
    rows = [*make_corpus(), *((2000 + i, generate_text(7, 30)) for i in range(150))]
    sets, _, component_ids = brute_force_jaccard_join(rows, 3, 90)
    groups_df = similarity_groups(table(spark, rows), Similarity(3, 90))
    assert sort_rows(groups_df.collect()) == sort_rows(
        (i, len(shingles), component_ids[i]) for i, shingles in sets
    )


def test_similar_pairs_of_distinct_sets_match_brute_force_with_small_frequency_table(
    spark,
):
    sets, links, _ = brute_force_jaccard_join(make_corpus(), 5, 80)
    canonical_ids = {
        shingles: min(i for i, other in sets if other == shingles)
        for i, shingles in sets
        if shingles and i is not None
    }
    result = similar_pairs(table(spark, make_corpus()), frequency_cells=512)
    assert sort_rows(result.members.collect()) == sort_rows(
        (i, canonical_ids.get(shingles, i)) for i, shingles in sets
    )
    assert sort_rows(result.links.collect()) == sort_rows(
        x for x in links if set(x) <= set(canonical_ids.values())
    )
    degrees = Counter(node for link in links for node in link)
    link_counts_df = result.link_counts().select("doc_id", "n_links")
    assert sort_rows(link_counts_df.collect()) == sort_rows(
        (i, degrees[i]) for i, _ in sets
    )


def test_large_near_duplicate_group_deduplicates_to_one_row_with_few_verifications(
    spark, monkeypatch
):
    verified_counts = []
    original_verify = jaccard_join._Index.verify
    monkeypatch.setattr(
        jaccard_join._Index,
        "verify",
        lambda index, pairs: verified_counts.append(pairs.size)
        or original_verify(index, pairs),
    )
    docs = table(
        spark,
        [
            *(
                (1000 + i, apply_random_edits(generate_text(0, 150), 1, i) + f" n{i}")
                for i in range(2500)
            ),
            *make_edge_case_rows(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (1000,),
        *((doc_id,) for doc_id, _ in make_edge_case_rows() if doc_id != 904),
    ]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(expected)
    assert sum(verified_counts) < 3 * 2500


def test_row_counts_scale_linearly_with_near_duplicates_across_frequency_classes(
    spark, monkeypatch
):
    original_open_entries = jaccard_join._Index.open_entries
    counts = []

    def spy_open_entries(index, sets):
        entries = original_open_entries(index, sets)
        counts.append(
            np.array(
                [
                    sets.count() + entries.count(),
                    sets.selectExpr("sum(size(entries))").first()[0],
                ]
            )
        )
        return entries

    monkeypatch.setattr(jaccard_join._Index, "open_entries", spy_open_entries)
    for num_copies in (300, 1500):
        docs = table(
            spark,
            [
                (i, apply_random_edits(generate_text(0, 400), 2, i) + f" n{i}")
                for i in range(num_copies)
            ],
        )
        assert drop_near_duplicates(docs).count() == 1
    join_growth, scan_growth = counts[1] / counts[0]
    assert join_growth < 5.5 and scan_growth < 6


def make_templated_texts(count, num_slots=12, num_choices=5, gap=15, longest=1):
    """Generate texts from one template, filling each slot with a random choice of up to ``longest`` words."""
    rng = random.Random(count)

    def make_segment(slot):
        choice = rng.randrange(num_choices)
        slot_words = [f"c{slot}-{choice}-{i}" for i in range(choice % longest + 1)]
        return [f"w{slot}-{i}" for i in range(gap)] + slot_words

    return [
        " ".join(word for slot in range(num_slots) for word in make_segment(slot))
        + " a b c d"
        for _ in range(count)
    ]


@pytest.fixture
def lengthened(monkeypatch):
    """Record the entries that each ``lengthened_entries`` call returns for sets in oversized buckets."""
    original = jaccard_join.lengthened_entries
    results = []
    monkeypatch.setattr(
        jaccard_join,
        "lengthened_entries",
        lambda *args: results.append(original(*args)) or results[-1],
    )
    return results


def make_near_duplicate_corpus():
    """Build fixed- and variable-length templated texts, edited copies that no signature separates, and duplicate rows and IDs."""
    templated = [
        *make_templated_texts(500, 9, 4),
        *make_templated_texts(300, 14, 2, gap=3, longest=3),
    ]
    borderline = [apply_random_edits(generate_text(9, 200), 3, i) for i in range(120)]
    rows = list(
        enumerate(
            [
                *templated,
                *borderline,
                *(apply_random_edits(x, 2, 0) for x in templated[::20]),
            ],
            start=1000,
        )
    )
    return [
        *rows,
        *rows[::50],
        (1001, templated[7] + " ps"),
        (1002, templated[600]),
        (None, templated[8]),
        *make_edge_case_rows(),
    ]


def test_longer_signatures_preserve_all_similar_pairs(spark, monkeypatch, lengthened):
    monkeypatch.setattr(jaccard_join, "_CROWD", 16)
    sets, *_ = brute_force_jaccard_join(make_near_duplicate_corpus(), 5, 80)
    canonical_ids = {
        shingles: i
        for i, shingles in sorted(
            (entry for entry in sets if entry[0] is not None and entry[1]), reverse=True
        )
    }
    similar_sets = (
        (x, y)
        for x, y in combinations(canonical_ids, 2)
        if 180 * len(x & y) >= 80 * (len(x) + len(y))
    )
    expected = {
        tuple(sorted((canonical_ids[x], canonical_ids[y])))
        for x, y in similar_sets
        if canonical_ids[x] != canonical_ids[y]
    }
    links_df = similar_pairs(table(spark, make_near_duplicate_corpus())).links
    assert set(map(tuple, links_df.collect())) == expected and len(expected) > 1000
    assert lengthened[0].select("id").distinct().count() > 800


def test_templated_text_groups_match_brute_force_when_buckets_exceed_broadcast_limit(
    spark, monkeypatch, lengthened
):
    monkeypatch.setattr(jaccard_join, "_CROWD", 64)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 500)
    monkeypatch.setattr(frames, "HOT_GROUPS", 20)
    rows = list(enumerate(make_templated_texts(800, 11, 4)))
    sets, _, component_ids = brute_force_jaccard_join(rows, 3, 90)
    groups_df = similarity_groups(table(spark, rows), Similarity(3, 90))
    assert sort_rows(groups_df.collect()) == sort_rows(
        (i, len(shingles), component_ids[i]) for i, shingles in sets
    )
    assert lengthened and 100 < len(set(component_ids.values())) < 700


def test_candidate_pair_rate_decreases_as_templated_corpus_grows(spark):
    def candidate_pair_rate(count):
        docs = create_df_from_columns(
            spark,
            id=range(count),
            component=range(count),
            text=make_templated_texts(count),
        )
        entries = lengthened_entries(
            docs.select("id", "component", jaccard_join._shingle_hashes(Similarity())),
            80,
        )
        return (
            entries.groupBy("signature")
            .count()
            .selectExpr("sum(count * (count - 1))")
            .first()[0]
            / count**2
        )

    small_corpus_rate, large_corpus_rate = run_concurrently(
        spark, lambda: candidate_pair_rate(2000), lambda: candidate_pair_rate(10_000)
    )
    assert large_corpus_rate < 0.6 * small_corpus_rate and small_corpus_rate < 0.2


def test_empty_input_returns_no_rows(spark):
    assert similarity_groups(table(spark, [])).count() == 0
