"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "to",
    "size",
    "salt",
    "number",
    "rank",
    "host",
    "page",
    "set",
    "root",
    "node",
    "draw",
    "kept",
    "score",
    "fingerprint",
    "removed",
    "secrets",
    "position",
    "n_tokens",
    "N_Words",
    "toxic",
    "verdict",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words from a skewed vocabulary, using UTF-8 characters of one to four bytes."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("taeéoNsr語😀"[int(digit)] for digit in str(word_id * 7))
        for word_id in word_ids
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in each column, blank and long texts, unusual whitespace, ties, duplicate rows and IDs."""
    passage = generate_text(1, 60)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, "One", ""),
        (5, "one", "é"),
        (6, "no\u00a0break\u2028line\x1cfield\x85next \x00 null", "Z"),
        (7, passage, "a"),
        (7, passage, "a"),
        (8, passage, "b"),
        (9, passage.replace(" ", "\n "), None),
        (10, f"{generate_text(2, 30)} {passage} {generate_text(3, 30)}", "b"),
        (10, generate_text(4, 40), "b"),
        (None, passage, "a"),
        (None, None, None),
        (-5, generate_text(5, 25), "b"),
        (2**62, generate_text(5, 25), "b"),
        (11, generate_text(6, 30_000), "a"),
        (12, "a" * 3000, "b"),
        (13, "a" * 70 + " " + "ab" * 900, "b"),
        (14, "over and over again and " * 40, "a"),
    ]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding columns to test name collisions."""
    docs = spark.createDataFrame([(*row, "site")[:3] for row in rows], DOCUMENT_SCHEMA)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
