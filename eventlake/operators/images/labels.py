"""Parse the model's two label files, which map class id to uid and uid to a list of synonyms.

Both are passed as ``line_no, line_text`` rows, with a ``source_file`` column if there are several files. For
duplicate keys, the last entry in the last file takes precedence.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.numbers import text_to_int
from eventlake.operators.ordered import next_value, prepare_ordered_rows
from eventlake.session import materialize

# Matches a uid, whitespace and a label. The label ends at any whitespace character other than a space.
LABEL_LINE = r"(?U)(n[0-9]+)\s+(\S[ \S]*)"
# Prefix of the class id lines in the class file. The following line contains the class's uid.
CLASS_LINE_PREFIX = "  target_class:"

_MAX_REPORTED_ERRORS = 10


class LabelFileError(ValueError):
    """Raised when the label files are malformed or inconsistent with each other."""


def _with_source(lines: DataFrame, default: str) -> DataFrame:
    return (
        lines
        if "source_file" in lines.columns
        else lines.withColumn("source_file", F.lit(default))
    )


def _get_last_entries(entries: DataFrame, key: str, value: str) -> DataFrame:
    """Return the last ``value`` per ``key``, with a ``problem`` message for the first line missing either."""
    position = F.struct("source_file", "line_no")
    error_message = F.format_string(
        "malformed line %d of %s: '%s'", "line_no", "source_file", "line_text"
    )
    is_malformed = F.col(key).isNull() | F.col(value).isNull()
    return entries.groupBy(key).agg(
        F.max_by(value, position).alias(value),
        F.min_by(error_message, F.when(is_malformed, position)).alias("problem"),
    )


def read_label_names(lines: DataFrame) -> DataFrame:
    """Parse the label file into ``uid, label, problem`` rows, skipping blank lines."""

    def extract_group(index: int) -> Column:
        return F.nullif(F.regexp_extract("line_text", LABEL_LINE, index), F.lit(""))

    non_blank_df = _with_source(lines, "the label file").where(
        F.col("line_text").rlike(r"(?U)\S")
    )
    return _get_last_entries(
        non_blank_df.withColumns({"uid": extract_group(1), "label": extract_group(2)}),
        "uid",
        "label",
    )


def read_class_uids(lines: DataFrame) -> DataFrame:
    """Parse the class file into ``class_id, uid, problem`` rows, ignoring lines outside class entries."""

    def extract_value(column: str) -> Column:
        return F.get(F.split(column, ": ", 2), 1)

    ordered_lines = prepare_ordered_rows(
        _with_source(lines, "the class file"), ["source_file"], ["line_no"]
    )
    entries = (
        ordered_lines.scan(next_line=next_value(F.col("line_text")))
        .rows.where(F.col("line_text").startswith(CLASS_LINE_PREFIX))
        .withColumns(
            {
                "class_id": text_to_int(extract_value("line_text")),
                "uid": F.btrim(extract_value("next_line"), F.lit('" ')),
            }
        )
    )
    return _get_last_entries(entries, "class_id", "uid")


def build_label_lookup(class_uids: DataFrame, label_names: DataFrame) -> DataFrame:
    """Return ``class_id, uid, label`` rows. Raises ``LabelFileError`` for a malformed line or an unlabelled uid."""
    joined_df = class_uids.join(
        label_names.withColumnRenamed("problem", "label_problem"), "uid", "full"
    )
    no_label_error = F.when(
        F.col("label").isNull(), F.format_string("no label for uid '%s'", "uid")
    )
    validated_df = materialize(
        joined_df.withColumn(
            "problem", F.coalesce("problem", "label_problem", no_label_error)
        )
    )
    errors = (
        validated_df.select("problem")
        .dropna()
        .orderBy("problem")
        .take(_MAX_REPORTED_ERRORS)
    )
    if errors:
        raise LabelFileError("; ".join(error for (error,) in errors))
    return validated_df.where(F.col("class_id").isNotNull()).select(
        "class_id", "uid", "label"
    )


def add_label_phrases(
    lookup_df: DataFrame, plural_overrides: Mapping[str, bool] | None = None
) -> DataFrame:
    """Add ``noun`` (the first synonym, in lower case), ``is_plural`` and ``phrase`` (the noun with its article).

    Plurals and articles are inferred from spelling, not pronunciation. ``plural_overrides`` corrects nouns that
    the suffix rule misclassifies, such as ``{"geese": True, "lens": False}``.
    """
    noun = F.col("noun")
    is_plural = noun.rlike(r"(?<![sui])s\z")
    if plural_overrides:
        override_map = F.map_from_arrays(
            F.lit(list(plural_overrides)), F.lit(list(plural_overrides.values()))
        )
        is_plural = F.coalesce(F.try_element_at(override_map, noun), is_plural)
    article = (
        F.when(F.col("is_plural"), "")
        .when(noun.rlike(r"\A[aeiou]"), "an ")
        .otherwise("a ")
    )
    return (
        lookup_df.withColumn("noun", F.lower(F.substring_index("label", ", ", 1)))
        .withColumn("is_plural", is_plural)
        .withColumn("phrase", F.concat(article, noun))
    )
