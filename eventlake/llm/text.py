"""Column expressions for text. Words are delimited by the six ASCII whitespace characters."""

import functools
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def without(text: Column | str, characters: str) -> Column:
    """Remove the given characters, treating null as empty. Unlike a regex, ``replace`` avoids decoding the text."""
    return functools.reduce(
        lambda acc, character: F.replace(acc, F.lit(character)),
        characters,
        null_to_empty(text),
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for each array element. Binding it to a lambda argument avoids this.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
