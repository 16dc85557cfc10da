"""Reader for corpus tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name.

    Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages`` (page_id, url).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
