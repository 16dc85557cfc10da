"""Tests that each corpus pipeline stage passes its results on to the next stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def run_pipeline_stages(spark, docs, output_dir) -> list:
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        outputs.append(docs := spark.read.parquet(str(output_dir / name)))
    return outputs


def test_bad_documents_are_dropped_at_expected_stage(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 150), "ab"[i % 2]) for i in range(14)]
    rows = [(i, f"{text}\nMade by our team", source) for i, text, source in clean_rows]
    rows += [
        (20, "too short", "a"),
        (21, generate_text(3, 150), "c"),
        (22, apply_random_edits(generate_text(4, 150), 0, 1), "a"),
    ]
    docs = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    cleaned_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = (
        run_pipeline_stages(spark, docs, tmp_path)
    )

    expected_cleaned = [(i, text, len(text)) for i, text, _ in clean_rows + rows[-2:]]
    assert to_multiset(cleaned_df, "doc_id", "text", "n_chars") == Counter(
        expected_cleaned
    )
    assert to_multiset(exact_deduped_df, "doc_id") == Counter(
        (i,) for i in [*range(14), 22]
    )
    assert to_multiset(near_deduped_df, "doc_id") == Counter((i,) for i in range(14))
    assert (
        to_multiset(mixed_df, "doc_id")
        == {(i,): 2 - i % 2 for i in range(14)}
        == to_multiset(encoded_df, "doc_id")
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, rows):
    docs = make_documents(spark, rows)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = stage(spark, docs, "unused")
        assert result.dtypes == docs.dtypes
        assert set(result.collect()) <= set(docs.collect()) and result.isEmpty() == (
            not rows
        )
    assert encode(spark, docs, "unused").count() == len(rows)


def test_full_run_matches_stage_by_stage_run(spark, small_dir, tmp_path):
    expected = run_pipeline_stages(
        spark, spark.read.parquet(f"{small_dir}/documents.parquet"), tmp_path
    )[-1]
    assert to_multiset(corpus_pipeline.run(spark, small_dir)) == to_multiset(expected)
