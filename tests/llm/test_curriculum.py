"""Tests that source mixing meets per-source targets and follows the weight schedules."""

from collections import Counter

import pytest

from eventlake.llm import queries
from eventlake.llm.curriculum import mix_sources, schedule_by_name, build_training_order
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def redistribute_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * source_sizes.total()
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(mixed_df, rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(plain.words(text))
    targets = redistribute_targets(source_sizes)
    result = mixed_df.collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (i, len(plain.words(t))) for i, t, _ in rows
    )
    for row in result:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[name] - target) <= max_doc_sizes[name] / 2 + 1e-6
        for name, target in targets.items()
    )


def test_mix_meets_targets_on_sample_data(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.curriculum_mix(spark, sample_dir), rows)


def test_mix_meets_targets_with_edge_cases_and_many_sources(spark, as_if_huge):
    rows = make_edge_case_documents() + [
        (100 + i, generate_text(i, 5 + 7 * i), f"source {i % 150}") for i in range(300)
    ]
    assert_meets_targets(
        queries.build_production_mix(make_documents(spark, rows)), rows
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs = make_documents(
        spark,
        [
            (i, "two words", ("rising", "falling", "unlisted")[i % 3])
            for i in range(300)
        ],
    )
    schedule = schedule_by_name({"rising": (0, 1), "falling": (2, 0, 0)})
    order = build_training_order(mix_sources(docs, schedule, budget=2 / 3)).collect()
    quantiles = [(i + 0.5) / 100 for i in range(100)]
    assert [row.position for row in order] == sorted(row.position for row in order)
    assert [row.position for row in order if row.source == "rising"] == pytest.approx(
        [q**0.5 for q in quantiles]
    )
    expected_falling = [(1 - (1 - q) ** 0.5) / 2 for q in quantiles]
    assert [row.position for row in order if row.source == "falling"] == pytest.approx(
        expected_falling
    )
    assert len(order) == 200


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = make_documents(spark, [(1, "a b", "x"), (2, "c", None)])
    mixed_df = mix_sources(
        docs, schedule_by_name({None: (5,)}, others=(1,)), budget=10, max_epochs=3
    )
    assert to_multiset(mixed_df, "doc_id", "target", "taken", "row") == Counter(
        [(1, 6, 6, "extra"), (2, 3, 3, "extra")]
    )


def test_mix_is_independent_of_partitioning(spark, configure):
    docs = make_documents(
        spark, [(i, generate_text(i, 1 + i % 17), "ab"[i % 2]) for i in range(200)]
    )
    expected = to_multiset(
        build_training_order(queries.build_production_mix(docs)), "doc_id", "position"
    )
    configure({"spark.sql.shuffle.partitions": "9"})
    assert (
        to_multiset(
            build_training_order(queries.build_production_mix(docs.repartition(7))),
            "doc_id",
            "position",
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    assert to_multiset(
        queries.build_production_mix(make_documents(spark, rows)), "target", "taken"
    ) == Counter([(0, 0)] * len(rows))
