"""Tests that the Shift-And automaton agrees with regular expressions and site rules apply as documented."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from eventlake.llm.arrays import string_bytes
from eventlake.llm.queries import SITE_RULES
from eventlake.llm.structures.shift_and import GlobAutomaton
from eventlake.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from tests.llm.corpora import to_multiset, make_documents

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]", "\\*": r"\*"}
GLOBS = st.lists(
    st.sampled_from([*GLOB_TO_REGEX, "a", "b", "/", "é", "ab" * 20]), max_size=6
).map("".join)
TEXTS = st.lists(
    st.sampled_from(["a", "b", "/", "é", "語", "*", "ab" * 20]), max_size=6
).map("".join)


@given(st.lists(GLOBS, max_size=12), st.lists(TEXTS, max_size=12))
def test_automaton_returns_first_matching_glob(globs, texts):
    patterns = [
        re.sub(r"\\\*|\*\*|\*|\?", lambda match: GLOB_TO_REGEX[match[0]], glob)
        for glob in globs
    ]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text)), -1
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(globs)
        .first_match(*string_bytes(pa.array(texts, pa.string())))
        .tolist()
        == expected
    )


def get_url_verdicts(spark, urls, rules):
    pages_df = make_documents(spark, [(None, url) for url in urls])
    return to_multiset(
        classify_urls(pages_df, rules, url_col="text"),
        "text",
        "host",
        "path",
        "rule",
        "verdict",
    )


def test_applies_longest_matching_site_rule_and_falls_back_to_globs(spark):
    long_path = "/es/" + "x" * 20_000
    # Synthetic URLs.
    cases = [
        (
            "https://Blog.EXAMPLE.org/es/1?a=/b#c",
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("https://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("https://casino.example.org/", "casino.example.org", "/", "org/", ALLOW),
        ("https://example.org?x=/es/", "example.org", "", None, ALLOW),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        (
            "x://É.example.com/de/\n://y",
            "É.example.com",
            "/de/\n://y",
            "com/de/",
            BLOCK,
        ),
        ("https://example.net/a.com/de/", "example.net", "/a.com/de/", None, ALLOW),
        ("https://free-bets.example.net/", "free-bets.example.net", "/", None, BLOCK),
        (
            "https://roads.example.net/casino.html",
            "roads.example.net",
            "/casino.html",
            None,
            ALLOW,
        ),
        ("https://example.net/a/setup.exe", "example.net", "/a/setup.exe", None, BLOCK),
        (
            f"https://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    assert get_url_verdicts(spark, [case[0] for case in cases], SITE_RULES) == Counter(
        cases
    )


def test_block_wins_ties_and_host_only_rule_requires_full_host_match(spark):
    rules = [SiteRule(ALLOW, "a.example"), SiteRule(BLOCK, "A.example")]
    assert get_url_verdicts(
        spark, ["x://a.example", "x://a.examples/"], rules
    ) == Counter(
        [
            ("x://a.example", "a.example", "", "a.example", BLOCK),
            ("x://a.examples/", "a.examples", "/", None, ALLOW),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert not get_url_verdicts(spark, [], SITE_RULES)
