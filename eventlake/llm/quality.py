"""Quality rules for repetition within a document and boilerplate lines shared across a host's documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.frames import (
    PassthroughColumns,
    broadcast_if_small,
    checkpoint_and_cleanup,
)
from eventlake.llm.text import (
    WHITE_SPACE,
    WORD_PATTERN,
    let,
    null_to_empty,
    without,
    words,
)
from eventlake.operators.columns import compute_once

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_COLUMNS = ("base_failed", "kept", "depleted", "n_removed_lines", "clean_text")
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    # A text fails the base checks if it has too few words, or too many in repeated n-grams (n = repeat_window).
    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    # A line is boilerplate if its per-host document frequency exceeds both this count and this fraction.
    max_line_documents: int = 5
    max_line_share: float = 0.01
    # A text is depleted if line removal leaves less than this count or fraction of its non-whitespace characters.
    min_remaining_chars: int = 50
    min_remaining_share: float = 0.2
    # Above this document count, a line is boilerplate regardless of max_line_share. Such lines are kept if they are
    # longer in total than the rest or removing them would deplete the text: they are then main content shared with
    # near-duplicates.
    widespread_line_documents: int = 100


def evaluate_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate lines and flag the documents to keep.

    Lines are compared by a 64-bit hash after lowercasing, removing whitespace and replacing each number with 0.
    Documents are counted by distinct text, so exact duplicates of a page don't turn its lines into boilerplate.
    Texts are shuffled only if the caller selects them and the list of removals is too large to broadcast.

    Returns every row with these columns added, replacing input columns of the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line of the text;
    - ``n_repeat_words``: words covered by an n-gram that occurs more than once in the text;
    - ``base_failed`` and ``depleted`` (see ``QualityThresholds``), and ``kept`` if neither is true;
    - ``n_removed_lines``, and ``clean_text`` with those lines removed.

    A null text has zero metrics, fails and stays null. Null hosts form their own group. Blank lines are never
    removed. Texts are not truncated, duplicate rows get identical results, and empty input gives empty output.
    """
    passthrough = PassthroughColumns(docs, METRIC_COLUMNS + _RESULT_COLUMNS)
    host_key = F.xxhash64(F.col(host_col).isNull(), host_col)
    keyed_df = docs.select(
        *passthrough.hidden,
        host_key.alias("host"),
        F.xxhash64(host_key, text_col).alias("page"),
        F.col(text_col).alias("text"),
    )
    boilerplate_df = broadcast_if_small(_find_page_boilerplate(keyed_df, thresholds))
    metrics_df = compute_once(
        keyed_df,
        "measures",
        _compute_text_metrics(null_to_empty("text"), thresholds.repeat_window),
    )

    n_words, n_repeat_words, removed = map(
        F.col, ("measures.n_words", "measures.n_repeat_words", "removed")
    )
    failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    depleted = F.coalesce("depleted", F.lit(False))
    result_df = metrics_df.join(boilerplate_df, ["host", "page"], "left").select(
        *passthrough.aliases,
        "measures.*",
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.zeroifnull(F.array_size(removed)).cast("bigint").alias("n_removed_lines"),
        F.when(removed.isNull(), F.col("text"))
        .otherwise(_remove_lines(F.col("text"), removed))
        .alias("clean_text"),
    )
    return result_df.select(*passthrough.restored, *METRIC_COLUMNS, *_RESULT_COLUMNS)


def _compute_text_metrics(text: Column, ngram_size: int) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column) -> Column:
        values = (
            F.size(tokens),
            F.length(F.concat_ws("", tokens)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            let(
                lines,
                lambda all_lines: F.size(all_lines)
                - F.size(F.array_distinct(all_lines)),
            ),
            F.when(
                F.size(tokens) > ngram_size, _count_repeated_words(tokens, ngram_size)
            ).otherwise(0),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return let(words(text), build_metrics)


def _count_repeated_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(entries, i - 1)["run"] == entry["run"]) | (
                F.get(entries, i + 1)["run"] == entry["run"]
            )

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.sort_array(
            F.transform(
                ngrams, lambda ngram, i: F.struct(ngram.alias("run"), i.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(let(entries, find_duplicate_starts), count_covered_words)
        )

    positions = F.sequence(F.lit(1), F.size(tokens) - ngram_size + 1)
    return let(
        F.transform(
            positions, lambda pos: F.concat_ws(" ", F.slice(tokens, pos, ngram_size))
        ),
        count_from_ngrams,
    )


def _find_page_boilerplate(
    keyed_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``removed`` line numbers and the ``depleted`` flag for each distinct page with boilerplate."""
    normalized = F.regexp_replace(
        F.lower(without("text", WHITE_SPACE.replace("\n", ""))), "[0-9]+", "0"
    )
    hashed = F.transform(
        F.split(normalized, "\n"),
        lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.length(line).alias("chars")
        ),
    )
    pages_df = checkpoint_and_cleanup(
        keyed_df.select("host", "page", hashed.alias("lines")).dropDuplicates(
            ["host", "page"]
        )
    )
    page_chars = F.aggregate(
        "lines.chars", F.lit(0), lambda total, chars: total + chars
    )
    lines_df = (
        pages_df.withColumn("page_chars", page_chars)
        .select(
            "host", "page", "page_chars", F.posexplode("lines").alias("number", "entry")
        )
        .select("host", "page", "page_chars", "number", "entry.*")
    )

    max_documents = F.greatest(
        F.count("*") * thresholds.max_line_share, F.lit(thresholds.max_line_documents)
    )
    distinct_lines = F.array_distinct(
        F.filter("lines", lambda entry: entry["chars"] > 0)["line"]
    )
    frequent_lines_df = (
        pages_df.select("host", F.explode(distinct_lines).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > thresholds.max_line_documents)
        .join(
            broadcast_if_small(
                pages_df.groupBy("host").agg(max_documents.alias("limit"))
            ),
            "host",
        )
        .withColumn("above_share", F.col("documents") > F.col("limit"))
        .where(
            F.col("above_share")
            | (F.col("documents") > thresholds.widespread_line_documents)
        )
    )

    above_share = F.col("above_share")
    content_chars = F.col("page_chars") - F.sum("chars")
    widespread_chars = F.zeroifnull(F.sum(F.when(~above_share, F.col("chars"))))
    min_chars = F.greatest(
        F.col("page_chars") * thresholds.min_remaining_share,
        F.lit(thresholds.min_remaining_chars),
    )
    is_body = content_chars < F.greatest(widespread_chars, min_chars)
    removed = F.when(
        is_body, F.collect_list(F.when(above_share, F.col("number")))
    ).otherwise(F.collect_list("number"))
    remaining_chars = content_chars + F.when(is_body, widespread_chars).otherwise(0)
    return (
        lines_df.join(
            broadcast_if_small(frequent_lines_df.select("host", "line", "above_share")),
            ["host", "line"],
        )
        .groupBy("host", "page", "page_chars")
        .agg(removed.alias("removed"), (remaining_chars < min_chars).alias("depleted"))
        .where(F.size("removed") > 0)
        .drop("page_chars")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
