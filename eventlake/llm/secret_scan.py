"""Finding credentials in text: by their known shapes, and by stretches that look random."""

import functools
import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import let, null_to_empty
from eventlake.operators.columns import compute_once

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 12
# The known shapes: a value assigned to a telling name, an access key id and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}

# Sums of c * log2(c) are kept as integers in these units, so that a long slide gathers no rounding error.
_UNITS_PER_BIT = 1 << 32

# Runs of these lengths hold few windows or none, and are also measured whole.
SHORT_LENGTHS = range(16, 33)
# About two standard deviations of the entropy of a random run of such a length.
_ENTROPY_MARGIN_BITS = 0.3


def _expected_entropy(length: int, symbols: int) -> float:
    """The expected entropy per character of a random run, in which each symbol's count is binomial."""
    ways = (
        (count, math.comb(length, count) * (symbols - 1) ** (length - count))
        for count in range(1, length + 1)
    )
    return symbols * sum(
        n / symbols**length * count / length * math.log2(length / count)
        for count, n in ways
    )


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``alphabet`` that fit all ``required`` patterns are candidates.

    One is a secret if some ``window`` of its characters has ``min_bits`` of Shannon entropy per character,
    or if it is short and has ``short_run_bits`` as a whole.
    """

    kind: str
    alphabet: str
    required: tuple[str, ...]
    window: int
    min_bits: float

    def __post_init__(self):
        if not 2 <= self.window <= 127:
            raise ValueError("A window has 2 to 127 characters.")

    def short_run_bits(self, length: int) -> float:
        """A short run may fall as far below a random one of its length as a window may, or as chance explains."""
        slack = max(
            _expected_entropy(self.window, len(self.alphabet)) - self.min_bits,
            _ENTROPY_MARGIN_BITS,
        )
        return _expected_entropy(length, len(self.alphabet)) - slack


_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
# Words vary their letters about as much as keys do. But they seldom have both a rare letter and five consonants in
# a row, other than by digraphs such as "ch".
_NON_WORD_PATTERNS = (
    "^[^0-9+]*$",
    "[A-Za-z]{16}",
    "(?i)[jqxz]",
    "(?i)(?:(?!sch|[cgpst]h|tz|pf)[b-df-hj-np-tv-z]){5}",
)

# The required patterns leave plain words and numbers alone, and leave a run to the narrowest class that holds it.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, ("[0-9]", "[A-Fa-f]"), 32, 3.1),
    CharacterClass(
        "entropy_upper",
        string.ascii_uppercase + string.digits,
        ("[0-9]", "[G-Z]"),
        20,
        3.6,
    ),
    CharacterClass(
        "entropy_lower",
        string.ascii_lowercase + string.digits,
        ("[0-9][a-z]+[0-9]", "[g-z]"),
        20,
        3.6,
    ),
    CharacterClass(
        "entropy_mixed", _KEY_CHARACTERS, ("[0-9+]", "[g-z]", "[G-Z]"), 24, 4.1
    ),
    CharacterClass("entropy_letters", _KEY_CHARACTERS, _NON_WORD_PATTERNS, 24, 3.5),
)

# Random-looking strings that are public: placeholders, counting sequences, integrity hashes and public SSH keys.
ALLOW_LIST = (
    "(?i)example|placeholder|changeme|dummy",
    "(?i)0123456789|abcdefghij",
    "^sha(?:1|256|384|512)-",
    "^AAAA[BC]3Nza",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end), in code points from 0 with the end excluded.

    Every match of one of the ``SHAPES`` is a span, and so is every random-looking candidate of one of the
    ``classes``, unless a pattern of the ``allow_list`` is found in the candidate. Spans of different kinds may
    overlap. They are sorted by start, then by kind: first the shapes, then the classes, each as listed.

    An input column named ``secrets`` is replaced. A null or empty text has no spans. Texts are read whole,
    repeated rows get equal results, and no rows give no rows. Nothing is shuffled.
    """
    text = null_to_empty(text_col)
    found = {
        kind: _find_match_spans(text, pattern)
        for kind, pattern in SECRET_PATTERNS.items()
    }
    found["assign"] = F.filter(
        found["assign"],
        lambda match: F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_CHARS,
    )
    found |= {
        characters.kind: _find_high_entropy_spans(text, characters, allow_list)
        for characters in classes
    }

    def ranked(rank: int, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(rank).alias("rank"),
                m["end"].alias("end"),
            ),
        )

    def named(span: Column) -> Column:
        kind = F.lit(list(found))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.sort_array(
        F.concat(
            *(ranked(rank, matches) for rank, matches in enumerate(found.values()))
        )
    )
    return compute_once(docs, "secrets", F.transform(spans, named))


def _find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost, non-overlapping matches as (start, end, value).

    No built-in gives their offsets, so these are summed from the lengths of the matches and the gaps before them.
    """

    def located(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        ends = let(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            _prefix_sums,
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling strides, since growing an array element by element takes quadratic time."""
    bits = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
    return F.aggregate(
        F.transform(bits, lambda bit: F.pow(2, bit).cast("int")),
        numbers,
        lambda sums, stride: F.transform(
            sums, lambda own, i: own + F.zeroifnull(F.get(sums, i - stride))
        ),
    )


def _find_high_entropy_spans(
    text: Column, characters: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        run = match["value"]
        tests = [
            *map(run.rlike, characters.required),
            *(~run.rlike(allowed) for allowed in allow_list),
        ]
        is_candidate = functools.reduce(
            lambda so_far, test: so_far & test, tests, F.lit(True)
        )
        length = F.length(run)
        is_short = length.between(SHORT_LENGTHS[0], SHORT_LENGTHS[-1])
        as_whole = F.when(
            is_short, _entropy(run) >= F.get(short_bits, length - SHORT_LENGTHS[0])
        )
        peak = F.when(
            length >= characters.window,
            max_window_entropy(run, characters.alphabet, characters.window),
        )
        return F.when(is_candidate, as_whole | (peak >= characters.min_bits))

    short_bits = F.lit([characters.short_run_bits(length) for length in SHORT_LENGTHS])
    shortest = min(characters.window, SHORT_LENGTHS[0])
    return F.filter(
        _find_match_spans(text, f"[{re.escape(characters.alphabet)}]{{{shortest},}}"),
        is_secret,
    )


def _entropy(run: Column) -> Column:
    """The entropy of a whole run in bits per character. It takes quadratic time, which suits only short runs."""

    def add_bits(total: Column, character: Column) -> Column:
        return total + F.log2(
            F.length(run) / (F.length(run) - F.length(F.replace(run, character)))
        )

    return F.aggregate(F.split(run, ""), F.lit(0.0), add_bits) / F.length(run)


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters of a run that is at least that long.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the counts ``c`` in the window. A slide takes
    one character out and one in, which changes two counts and two terms. The counts are held as a string with
    one ASCII code per symbol, because ``overlay`` changes a string in one copy and no function does so for arrays.
    """
    terms = [
        round(count * math.log2(max(count, 1)) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]

    def state(counts: Column, total: Column, least: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def recount(before: Column, symbol: Column, change: int) -> Column:
        count = F.ascii(F.substr(before["counts"], symbol, F.lit(1)))
        term = F.array(*(F.lit(value).cast("bigint") for value in terms))
        counts = F.overlay(before["counts"], F.char(count + change), symbol, F.lit(1))
        return state(
            counts,
            before["total"] - term[count] + term[count + change],
            before["least"],
        )

    def least_total(symbols: Column) -> Column:
        def slide(before: Column, i: Column) -> Column:
            shrunk = F.when(
                i >= window, recount(before, F.get(symbols, i - window), -1)
            ).otherwise(before)
            grown = let(shrunk, lambda now: recount(now, symbols[i], 1))
            return let(grown, lambda now: now.withField("least", lowest(now, i)))

        def lowest(now: Column, i: Column) -> Column:
            return F.when(i >= window, F.least(now["least"], now["total"])).otherwise(
                now["total"]
            )

        zero = F.lit(0).cast("bigint")
        empty = state(F.repeat(F.char(F.lit(0)), len(alphabet)), zero, zero)
        return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), empty, slide)[
            "least"
        ]

    symbols = F.transform(
        F.split(run, ""), lambda character: F.position(character, F.lit(alphabet))
    )
    return math.log2(window) - let(symbols, least_total) / (window * _UNITS_PER_BIT)
