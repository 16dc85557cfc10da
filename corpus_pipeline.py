"""Pipeline that cleans, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is
materialized as Parquet and read back, so losing an executor requires recomputing at most the current stage.
All stages except the last preserve their input columns, regardless of name, and return no rows for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.curriculum import build_training_order
from eventlake.llm.exact_dedup import find_exact_duplicates
from eventlake.llm.frames import broadcast_if_small
from eventlake.llm.jaccard_join import JoinSettings, find_near_duplicate_groups
from eventlake.llm.quality import evaluate_quality_rules
from eventlake.llm.queries import build_production_mix, with_token_digests
from eventlake.llm.tables import read_corpus_table
from eventlake.session import build_session, new_work_dir

_INPUT_COLUMNS = ("doc_id", "text", "source")


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns by position so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _INPUT_COLUMNS else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and update ``n_chars``, dropping null, short, repetitive and boilerplate-heavy texts."""
    valid_df = (
        evaluate_quality_rules(_alias_passthrough_columns(docs))
        .where("kept")
        .withColumn("text", F.col("clean_text"))
    )
    if "n_chars" in docs.columns:
        n_chars_col = _alias_passthrough_columns(docs).columns[
            docs.columns.index("n_chars")
        ]
        valid_df = valid_df.withColumn(
            n_chars_col,
            F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(
                F.col(n_chars_col)
            ),
        )
    return _restore_input_columns(valid_df, docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the longest, then the first. Null counts as empty text."""
    return _restore_input_columns(
        find_exact_duplicates(_alias_passthrough_columns(docs)).where("kept"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard threshold of 0.8 on five-word shingles).

    Documents with a null id or no words never match and are always kept.
    """
    groups_df = find_near_duplicate_groups(
        docs, JoinSettings(shingle_words=5, threshold=0.8)
    )
    duplicate_ids_df = groups_df.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return _restore_input_columns(
        _alias_passthrough_columns(docs).join(
            broadcast_if_small(duplicate_ids_df), "doc_id", "left_anti"
        ),
        docs,
    )


def mix_to_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document as many times as the mix samples it, in training order. Those with no words are dropped."""
    return _restore_input_columns(
        build_training_order(build_production_mix(_alias_passthrough_columns(docs))),
        docs,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return with_token_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_curriculum),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing their outputs to a new work directory on shared storage."""
    work_dir = new_work_dir(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER")
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
