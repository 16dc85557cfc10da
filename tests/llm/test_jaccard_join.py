"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from eventlake.llm import queries
from eventlake.llm.components import connected_components
from eventlake.llm.jaccard_join import (
    JoinSettings,
    jaccard_join,
    find_near_duplicate_groups,
)
from eventlake.llm.structures.count_tree import CountTree, meets_jaccard_threshold
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def shingles(text: str | None, size: int) -> frozenset:
    words = plain.lower_words(text)
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def expected_similar_pairs(rows, settings: JoinSettings) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, settings.shingle_words))
        for doc_id, text, *_ in rows
        if doc_id is not None
    ]
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in itertools.combinations(shingle_sets, 2)
    )
    return [
        (i, j, n, total - n)
        for i, j, n, total in overlaps
        if n and n >= settings.exact_threshold * (total - n)
    ]


def expected_groups(rows, settings: JoinSettings) -> Counter:
    roots = plain.find_component_roots(
        {row[0] for row in rows} - {None},
        [pair[:2] for pair in expected_similar_pairs(rows, settings)],
    )
    return Counter(
        (i, len(shingles(text, settings.shingle_words)), roots.get(i))
        for i, text, *_ in rows
    )


def make_near_duplicate_clusters() -> list[tuple]:
    """Build variants above and below the threshold, two similar clusters, an overlap chain and tiny-vocabulary texts."""
    base_text = generate_text(1, 120)
    texts = [apply_random_edits(base_text, i, i % 6) for i in range(90)]
    texts += [
        apply_random_edits(apply_random_edits(base_text, 999, 3), i, i % 2)
        for i in range(40)
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[4 * i : 4 * i + 100 + i])
        for i in range(40)
    ]
    texts += [generate_text(i, 3 + i, vocabulary=3) for i in range(50)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 100))


def test_groups_match_brute_force_on_sample_data(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert to_multiset(queries.near_copies(spark, small_dir)) == expected_groups(
        rows, JoinSettings(3, 0.9)
    )


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(3, 0.9, tile_shingles=2500, block_bytes=50_000),
        JoinSettings(1, 0.5, token_groups=4, tile_shingles=9000),
        JoinSettings(2, 1.0),
    ],
)
def test_groups_match_brute_force_on_edge_cases_and_clusters(spark, settings):
    rows = make_edge_case_documents() + make_near_duplicate_clusters()
    assert to_multiset(
        find_near_duplicate_groups(make_documents(spark, rows), settings)
    ) == expected_groups(rows, settings)


def test_finds_all_similar_representative_pairs_across_tiles(spark, as_if_huge):
    rows = make_near_duplicate_clusters()
    settings = JoinSettings(3, 0.85, tile_shingles=6000)
    representatives = {shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    result = jaccard_join(make_documents(spark, rows), settings, every_pair=True)
    assert to_multiset(result.links) == Counter(
        expected_similar_pairs(
            [row for row in rows if row[0] in representatives.values()], settings
        )
    )
    assert to_multiset(result.copies) == Counter(
        (i, representatives[shingles(text, 3)])
        for i, text in rows
        if i not in representatives.values()
    )


def test_large_cluster_is_connected_with_few_edges(spark):
    rows = [(i, f"{generate_text(1, 100)} number{i}") for i in range(600)]
    edges = jaccard_join(
        make_documents(spark, rows), JoinSettings(tile_shingles=20_000)
    ).links.collect()
    assert set(
        plain.find_component_roots(range(600), [edge[:2] for edge in edges]).values()
    ) == {0}
    assert len(edges) < 2 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "A b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    groups = find_near_duplicate_groups(
        make_documents(spark, rows), JoinSettings(1, 0.9)
    )
    assert to_multiset(groups) == Counter([(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_documents_are_not_grouped(spark, rows):
    assert to_multiset(
        find_near_duplicate_groups(make_documents(spark, rows))
    ) == Counter((doc_id, 0, doc_id) for doc_id, _ in rows)


def test_count_tree_search_matches_brute_force_upper_bound_filter():
    rng = np.random.default_rng(0)
    threshold = Fraction(7, 10)
    vectors = rng.poisson(rng.uniform(1, 30, (700, 1)), (700, 8))
    sizes = vectors.sum(axis=1) + 1
    tree = CountTree(vectors, sizes)
    for vector, size in zip(vectors[:50], sizes):
        is_candidate = meets_jaccard_threshold(
            threshold, np.minimum(vectors, vector).sum(axis=1), sizes + size
        )
        assert (
            sorted(tree.search(vector, size, threshold))
            == np.flatnonzero(is_candidate).tolist()
        )


@pytest.mark.parametrize("links_per_task", [120, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = list(itertools.pairwise(rng.sample(range(200), 200))) + [
        (399, leaf) for leaf in range(300, 399)
    ]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(150)]
    components = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a int, b int"), links_per_task
    )
    assert to_multiset(components) == Counter(
        pair
        for pair in plain.find_component_roots(range(800), edges).items()
        if pair[0] != pair[1]
    )
