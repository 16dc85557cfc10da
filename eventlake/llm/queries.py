"""Queries that run each corpus operator with production settings on its full table in a data directory.

Results have one row per input row and use digests in place of texts, so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import curriculum, secret_scan, toxicity
from eventlake.llm.exact_dedup import find_exact_duplicates
from eventlake.llm.jaccard_join import JoinSettings, find_near_duplicate_groups
from eventlake.llm.language_model import train_and_score
from eventlake.llm.quality import evaluate_quality_rules
from eventlake.llm.substring_dedup import deduplicate_substrings
from eventlake.llm.tables import read_corpus_table
from eventlake.llm.text import null_to_empty
from eventlake.llm.tokenizing import encode_texts
from eventlake.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls

# These weights average 3, 1 and 2 over the training run. The first schedule decreases while the others increase.
SOURCE_SCHEDULES = ((4, 3, 2), (0.5, 1, 1.5), (1, 2, 3))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as held out, using a checksum of the id. Null ids are always held out."""
    return F.crc32(null_to_empty(F.col("doc_id").cast("string"))) % num_folds == 0


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Run ``mix_sources`` with the production schedules, budget and epoch limit."""
    return curriculum.mix_sources(
        docs, curriculum.schedule_by_rank(SOURCE_SCHEDULES), MIX_BUDGET, MAX_EPOCHS
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first position in the training mix."""
    mixed_df = build_production_mix(_read_documents(spark, data_dir, "source"))
    position_cols = F.array_min("positions").alias("first_position"), F.array_max(
        "positions"
    ).alias("last_position")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *position_cols
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching site rule, falling back to checks for unwanted URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "glob"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate line count and whether it passes the filter."""
    return evaluate_quality_rules(_read_documents(spark, data_dir, "source")).drop(
        "text", "source", "clean_text"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text")


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and of the decoded bytes."""
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encode_texts(docs, round_trip=True).select(
        "doc_id", "n_tokens", *digests, "token_ids"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the ids and of the decoded bytes."""
    return with_token_digests(_read_documents(spark, data_dir)).drop("token_ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 90% of the documents."""
    return train_and_score(
        _read_documents(spark, data_dir), training=~_is_held_out(10)
    ).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), JoinSettings(shingle_words=3, threshold=0.9)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels of 80% of the documents."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_held_out(5))
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out(5))
    model = toxicity.train_toxicity(toxicity.join_labels(docs, labels))
    return toxicity.score_toxicity(docs, model).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; return removal counts and a digest of the rest."""
    return deduplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
