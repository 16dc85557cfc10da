"""URL filtering with allow and block rules for sites and globs, evaluated in one pass over each canonical URL."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import string_bytes
from eventlake.llm.frames import PassthroughColumns
from eventlake.llm.structures.shift_and import GlobAutomaton, escape_glob
from eventlake.llm.text import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "glob", "verdict")


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(f"A host has no slash, and a path starts with one: {self}")

    @property
    def name(self) -> str:
        return self.host.encode().lower().decode() + self.path

    def globs(self) -> list[str]:
        suffixes = ["**"] if self.path else ["", "/**"]
        return [
            subdomain + escape_glob(self.name) + suffix
            for subdomain in ("", "*.")
            for suffix in suffixes
        ]


def host_word_globs(blocked_words: Sequence[str]) -> list[str]:
    """Build globs for hosts containing a blocked word, delimited by dots or hyphens, before the top-level domain."""
    return [
        f"{prefix}{escape_glob(word)}{delimiter}**"
        for word in blocked_words
        for prefix in ("", "*.", "*-")
        for delimiter in ".-"
    ]


# Keywords that indicate gambling, adult, pill-selling, advertising and link-farm hosts.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
# File extensions of downloads and page assets, which contain no natural-language text.
NON_TEXT_EXTENSIONS = (".css", ".exe", ".gif", ".jpg", ".js", ".mp4", ".png", ".zip")
BLOCKED_URL_GLOBS = (
    *host_word_globs(BLOCKED_HOST_WORDS),
    *(f"*/**{extension}" for extension in NON_TEXT_EXTENSIONS),
)


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    blocked_globs: Sequence[str] = BLOCKED_URL_GLOBS,
    default_verdict: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Classify each row's URL as allowed or blocked, without a shuffle.

    The canonical URL is the ``host`` (after the first ``://``, ASCII-lowercased) followed by the ``path``
    (without query or fragment). The longest matching site rule applies, and block rules take precedence on ties.
    If no site rule matches, a URL is blocked if it matches one of ``blocked_globs`` (see ``GlobAutomaton``), and
    otherwise gets ``default_verdict``.

    Adds ``host``, ``path``, ``rule`` and ``glob`` (whichever applied, else null) and ``verdict``, replacing
    input columns of those names. A null URL, or one without ``://``, has an empty host and path. URLs are not
    truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    sorted_rules = sorted(
        site_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    outcomes = [
        (glob, {"rule": rule.name, "verdict": rule.verdict})
        for rule in sorted_rules
        for glob in rule.globs()
    ]
    outcomes += [(glob, {"glob": glob, "verdict": BLOCK}) for glob in blocked_globs]
    automaton = GlobAutomaton([glob for glob, _ in outcomes])
    decisions = pa.array(
        [{"verdict": default_verdict}, *(outcome for _, outcome in outcomes)],
        pa.struct([(name, pa.string()) for name in ("rule", "glob", "verdict")]),
    )

    @F.arrow_udf("rule string, glob string, verdict string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        return decisions.take(automaton.first_match(*string_bytes(canonical_urls)) + 1)

    passthrough = PassthroughColumns(pages, _OUTPUT_COLUMNS)
    parsed = pages.select(
        *passthrough.hidden,
        ascii_lower(
            F.regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        F.regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 2).alias(
            "path"
        ),
    )
    classified = parsed.withColumn("decision", match_rules(F.concat("host", "path")))
    return classified.select(*passthrough.restored, "host", "path", "decision.*")
