"""Physical plan checks for the corpus queries, with the large-input code paths forced on."""

import re

import pytest

from eventlake.llm import queries
from eventlake.llm.frames import with_shuffle_cleanup


def shuffled_text_columns(df) -> list[str]:
    """Return the string columns that the physical plan shuffles through an Exchange, excluding source columns."""
    columns, nodes = [], [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns += re.findall(r"(\w+):string", node.schema().catalogString())
    return [name for name in columns if name not in ("source", "_carried_2")]


@pytest.mark.parametrize("query", [queries.curriculum_mix, queries.quality_verdicts])
def test_queries_without_text_output_do_not_shuffle_text(
    spark, small_dir, as_if_huge, query
):
    assert not shuffled_text_columns(query(spark, small_dir))


def test_exact_dedup_shuffles_only_digests_and_candidate_bytes(
    spark, small_dir, as_if_huge
):
    assert set(shuffled_text_columns(queries.exact_copies(spark, small_dir))) == {
        "digest",
        "bytes",
    }


@pytest.mark.parametrize(
    "query", [queries.curriculum_mix, queries.quality_verdicts, queries.secret_spans]
)
def test_plan_has_no_python_udfs(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_shuffle_cleanup_applies_only_to_marked_dataframe(spark):
    dfs = with_shuffle_cleanup(spark.range(3)), spark.range(3)
    modes = [df._jdf.queryExecution().shuffleCleanupMode().toString() for df in dfs]
    assert modes == ["RemoveShuffleFiles", "DoNotCleanup"]
