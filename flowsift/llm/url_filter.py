"""URL filtering by site rules and by a weighted vocabulary, matched with an Aho-Corasick automaton."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from flowsift.llm.expressions import null_to_empty

# Terms that are sufficient on their own to flag an adult, gambling or piracy site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "pornography",
    "sportsbook",
    "warez",
)
# Weights for terms that are common on such sites but also appear on legitimate ones.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "casino",
            "erotic",
            "escort",
            "escorts",
            "jackpot",
            "nude",
            "nudes",
            "viagra",
            "xxx",
        ),
        1.5,
    ),
    **dict.fromkeys(
        (
            "adult",
            "betting",
            "crack",
            "payday",
            "pills",
            "poker",
            "sex",
            "slots",
            "torrent",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "bet",
            "bonus",
            "cheap",
            "dating",
            "free",
            "girls",
            "hot",
            "loans",
            "replica",
            "webcam",
        ),
        0.5,
    ),
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HITS_TYPE = pa.struct(
    [
        ("strict", pa.list_(pa.string())),
        ("soft", pa.list_(pa.string())),
        ("weight", pa.float64()),
    ]
)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms and their thresholds.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = Vocabulary(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``hits`` (strict and soft terms, soft weight) and ``verdict`` to every row.

    The longest matching rule determines the verdict, with ties going to the first listed. If no rule matches, the full
    percent-decoded URL is checked against the vocabulary, ignoring case. URLs that are null or lack ``://`` get an
    empty host and path. Null and empty URLs are allowed. Rows are classified independently without a shuffle, so
    duplicates are preserved and empty input returns an empty result. Existing columns with these names are replaced.
    """
    url = null_to_empty(url_col)
    parsed = pages.withColumns(
        {
            "host": translate(
                regexp_extract(url, _HOST_AND_PATH, 1),
                _UPPERCASE_LETTERS,
                _UPPERCASE_LETTERS.lower(),
            ),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
            "hits": vocabulary_hits(url, vocabulary),
        }
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    hits = col("hits")
    meets_soft_thresholds = (size(hits.soft) >= vocabulary.min_soft_terms) & (
        hits.weight >= vocabulary.min_soft_weight
    )
    term_verdict = when(
        (size(hits.strict) > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    return parsed.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], term_verdict)}
    )


def vocabulary_hits(url: Column, vocabulary: Vocabulary) -> Column:
    """Return a URL's sorted, distinct ``strict`` and ``soft`` terms and the total ``weight`` of the soft terms."""

    @arrow_udf("struct<strict: array<string>, soft: array<string>, weight: double>")
    def hits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strict_terms = set(vocabulary.strict)
        automaton = ahocorasick.Automaton()
        for term in (*vocabulary.strict, *vocabulary.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_url(raw_url: str | None) -> tuple:
            terms = (
                _match_whole_terms(automaton, unquote(raw_url).lower())
                if raw_url and len(automaton)
                else set()
            )
            soft_hits = sorted(terms - strict_terms)
            return (
                sorted(terms & strict_terms),
                soft_hits,
                float(sum(vocabulary.soft[term] for term in soft_hits)),
            )

        for batch in batches:
            yield pa.array(map(match_url, batch.to_pylist()), _HITS_TYPE)

    return hits_udf(url)


def _match_whole_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """Find terms that form a whole word, alone or concatenated: ``freepoker`` matches, ``essex`` does not."""
    matches = [
        (last + 1 - len(term), last + 1, term) for last, term in automaton.iter(url)
    ]
    ends, candidates = set(), []
    for start, end, term in matches:
        if start in ends or not url[start - 1 : start].isalpha():
            ends.add(end)
            candidates.append((start, end, term))
    starts, terms = set(), set()
    for start, end, term in reversed(candidates):
        if end in starts or not url[end : end + 1].isalpha():
            starts.add(start)
            terms.add(term)
    return terms


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
