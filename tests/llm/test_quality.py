"""Tests that quality metrics match a reference implementation and only per-host boilerplate lines are removed."""

from collections import Counter

import pytest

from eventlake.llm import queries
from eventlake.llm.quality import (
    METRIC_COLUMNS,
    QualityThresholds,
    evaluate_quality_rules,
)
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def expected_quality_metrics(text: str | None) -> tuple:
    words = plain.words(text)
    lines = [line for line in (text or "").split("\n") if plain.words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_sample_metrics_match_reference_and_clean_documents_are_kept(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = Counter(
        (i, *expected_quality_metrics(text))
        for i, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(result_df, "doc_id", *METRIC_COLUMNS, "base_failed") == expected
    verdict_counts = to_multiset(result_df, "base_failed", "kept")
    assert (
        not verdict_counts[True, True]
        and verdict_counts[False, False] <= 0.01 * verdict_counts[False, True]
    )


def test_edge_case_metrics_match_reference(spark):
    rows = make_edge_case_documents() + [
        (20, "a a a a a", "x"),
        (21, "a a a a a a", "x"),
        (22, "# <b>\n\n \n \n# <b>\n# <b> ", "x"),
    ]
    result_df = evaluate_quality_rules(make_documents(spark, rows))
    expected = Counter(
        (i, text, "extra", *expected_quality_metrics(text)) for i, text, _ in rows
    )
    assert (
        to_multiset(
            result_df, "doc_id", "clean_text", "page", *METRIC_COLUMNS, "base_failed"
        )
        == expected
    )


@pytest.mark.parametrize("huge", [False, True])
def test_removes_host_boilerplate_and_rejects_depleted_documents(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    footer = "All of this page is the work of its many authors, since {}"
    rows = [
        (
            i,
            f"{footer.format(i)}\n{generate_text(i, 40)}\n\n {footer.upper().format(2000)}",
            None,
        )
        for i in range(3)
    ]
    rows += [
        (3, f"Short.\n{footer.format(1)}", None),
        (4, f"{footer.format(1)}\n{generate_text(4, 40)}", ""),
    ]
    rows += [(5 + i, generate_text(5, 40), None) for i in range(6)]
    result_df = evaluate_quality_rules(
        make_documents(spark, rows), QualityThresholds(max_line_documents=3)
    )
    assert to_multiset(
        result_df, "doc_id", "clean_text", "n_removed_lines", "depleted", "kept"
    ) == Counter(
        [(i, f"{generate_text(i, 40)}\n", 2, False, True) for i in range(3)]
        + [(3, "Short.", 1, True, False)]
        + [(i, text, 0, False, True) for i, text, _ in rows[4:]]
    )


def test_boilerplate_line_must_also_exceed_max_line_share(spark):
    docs_df = make_documents(
        spark, [(i, generate_text(i, 40) + "\nfooter" * (i < 4)) for i in range(20)]
    )
    for max_share, expected_count in ((0.2, 0), (0.15, 4)):
        result_df = evaluate_quality_rules(
            docs_df, QualityThresholds(max_line_documents=1, max_line_share=max_share)
        )
        assert result_df.where("n_removed_lines = 1").count() == expected_count


def test_removes_large_host_boilerplate_but_preserves_near_duplicate_bodies(spark):
    body = generate_text(0, 60)
    rows = [
        (i, f"{generate_text(i + 1, 40)}\nAll rights reserved.") for i in range(101)
    ]
    rows += [
        (i, f"{body}\n{generate_text(i, 20 * (i % 2))}\nMenu") for i in range(200, 404)
    ]
    rows += [
        (i, f"{generate_text(i, 40)}\nNot quite widespread.") for i in range(500, 600)
    ]
    filler_rows = [(i, f"{generate_text(i, 6)}\nMenu") for i in range(1000, 22_000)]
    result_df = evaluate_quality_rules(make_documents(spark, rows + filler_rows)).where(
        "doc_id < 1000"
    )
    assert to_multiset(result_df, "doc_id", "clean_text", "depleted") == Counter(
        (i, text.removesuffix("\nAll rights reserved.").removesuffix("\nMenu"), False)
        for i, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert not evaluate_quality_rules(make_documents(spark, [])).collect()
