"""Dense text features for toxicity classification."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from enum import IntEnum
from functools import lru_cache, partial
from itertools import chain
from string import ascii_letters, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flowsift.llm.expressions import null_to_empty

# Seed lexicons of common English abuse. Non-English and corpus-specific terms are learned from labels.
INSULTS = frozenset(
    "coward creep disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag "
    "stupid worthless".split()
)
PROFANITY = frozenset(
    "asshole bastard bitch bullshit crap cunt dickhead fuck fucker fucking shit slut whore".split()
)
THREATS = frozenset(
    "behead exterminate kill lynch murder slaughter stab strangle".split()
)
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi ton ta tes vous votre tú te ti tus "
    "usted ustedes".split()
)

FEATURES = (
    "hits",
    "hit_density",
    "distinct_hits",
    "distinct_hit_density",
    "peak_hits",
    "insult_density",
    "profanity_density",
    "threat_density",
    "learned_density",
    "second_person_density",
    "obfuscation_rate",
    "obfuscated_hit_rate",
    "addressed_hit_share",
    "address_closeness",
    "capital_share",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "punctuation_run_rate",
    "log_words",
)
STEM_LENGTHS = (4, 6)
MAX_TERM_REPEATS = 4
# Longer words are represented only by their stems, which bounds the lexicon size.
_MAX_TERM_LENGTH = 64
_TERM_LIST_TYPE = pa.list_(pa.string())
_PROXIMITY_WINDOW_WORDS = 5
_PEAK_WINDOW_WORDS = 50
_WORD_CACHE_SIZE = 1 << 18

_TOKEN = re.compile(r"(?:\w[.\-]){3,}\w\b|[\w@$]+(?:\*+[\w@$]+)*")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
_LOOKALIKES = str.maketrans("013457@$", "oieastas", ".-_*")
_UPPERCASE_RUN = re.compile(rb"[A-Z]{3,}")
_PUNCTUATION_RUN = re.compile(rb"[!?]{2,}")


class _TokenFlag(IntEnum):
    INSULT = 1
    PROFANE = 2
    THREAT = 4
    LEARNED = 8
    ADDRESS = 16
    OBFUSCATED = 32


_HIT_MASK = (
    _TokenFlag.INSULT | _TokenFlag.PROFANE | _TokenFlag.THREAT | _TokenFlag.LEARNED
)
_WORD_FLAGS = {
    **dict.fromkeys(INSULTS, _TokenFlag.INSULT),
    **dict.fromkeys(PROFANITY, _TokenFlag.PROFANE),
    **dict.fromkeys(THREATS, _TokenFlag.THREAT),
    **dict.fromkeys(SECOND_PERSON, _TokenFlag.ADDRESS),
}


def text_features(
    text: Column, lexicons: Sequence[frozenset[str]], lexicon_index: Column
) -> Column:
    """Compute ``FEATURES`` over the full text using ``lexicons[lexicon_index]``. All are 0 for null or empty text."""

    @arrow_udf("array<double>")
    def features_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        flag_fns = [
            lru_cache(_WORD_CACHE_SIZE // len(lexicons))(partial(_token_flags, lexicon))
            for lexicon in lexicons
        ]
        for contents, indices in batches:
            rows = (
                _compute_features(content.as_py(), flag_fns[i])
                for content, i in zip(contents, indices.to_pylist())
            )
            yield pa.array(rows, pa.list_(pa.float64()))

    return features_udf(null_to_empty(text).cast("binary"), lexicon_index)


def text_terms(text: Column) -> Column:
    """Extract candidate lexicon terms: words and their stems, with stems marked by a trailing ``*``.

    Each term is emitted once per occurrence, up to ``MAX_TERM_REPEATS`` times, so no single text dominates the counts.
    """

    @arrow_udf("array<string>")
    def terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_terms = lru_cache(_WORD_CACHE_SIZE // 4)(
            lambda token: _extract_terms(_deobfuscate(token))
        )

        def build_term_array(content: bytes) -> pa.Array:
            counts = Counter(chain.from_iterable(map(get_terms, _tokenize(content))))
            capped_terms = [
                term
                for term, count in counts.items()
                for _ in range(min(count, MAX_TERM_REPEATS))
            ]
            return pa.array([capped_terms], _TERM_LIST_TYPE)

        for contents in batches:
            yield pa.chunked_array(
                [build_term_array(content.as_py()) for content in contents],
                _TERM_LIST_TYPE,
            ).combine_chunks()

    return terms_udf(null_to_empty(text).cast("binary"))


def _tokenize(content: bytes) -> list[str]:
    return _TOKEN.findall(content.decode(errors="replace").lower())


def _deobfuscate(token: str) -> str:
    """Normalize an obfuscated token: ``1d10t``, ``i.d.i.o.t`` and ``idioooot`` all become ``idiot``."""
    if not token.isalpha():
        if not any(map(str.isalpha, token)):
            return token
        token = token.translate(_LOOKALIKES)
    return _REPEATED_CHARS.sub(r"\1", token) if _REPEATED_CHARS.search(token) else token


def _extract_terms(word: str) -> list[str]:
    stems = [word[:length] + "*" for length in STEM_LENGTHS if len(word) >= length]
    return [word, *stems] if len(word) <= _MAX_TERM_LENGTH else stems


def _token_flags(lexicon: frozenset[str], token: str) -> int:
    word = _deobfuscate(token)
    flags = _WORD_FLAGS.get(word, 0)
    if not lexicon.isdisjoint(_extract_terms(word)):
        flags |= _TokenFlag.LEARNED
    return flags if word == token else flags | _TokenFlag.OBFUSCATED


def _compute_features(content: bytes, get_flags: Callable[[str], int]) -> list[float]:
    tokens = _tokenize(content)
    flags = np.frombuffer(bytes(map(get_flags, tokens)), np.uint8)
    num_words = max(len(flags), 1)
    hit_indices = np.flatnonzero(flags & _HIT_MASK)
    pronoun_indices = np.flatnonzero(flags & int(_TokenFlag.ADDRESS))
    distinct_hits = len({tokens[i] for i in hit_indices})
    peak_hits = addressed_share = closeness = 0.0
    if len(hit_indices):
        peak_hits = (
            np.searchsorted(hit_indices, hit_indices + _PEAK_WINDOW_WORDS)
            - np.arange(len(hit_indices))
        ).max()
    if len(hit_indices) and len(pronoun_indices):
        next_pronoun = np.searchsorted(pronoun_indices, hit_indices)
        distances = np.abs(
            pronoun_indices.take([next_pronoun - 1, next_pronoun], mode="clip")
            - hit_indices
        ).min(axis=0)
        addressed_share = np.mean(distances <= _PROXIMITY_WINDOW_WORDS)
        closeness = 1 / (1 + distances.min())

    def count_chars(chars: str) -> int:
        return len(content) - len(content.translate(None, chars.encode()))

    return [
        len(hit_indices),
        len(hit_indices) / num_words,
        distinct_hits,
        distinct_hits / num_words,
        float(peak_hits),
        *(np.count_nonzero(flags & int(flag)) / num_words for flag in _TokenFlag),
        np.count_nonzero(flags[hit_indices] & int(_TokenFlag.OBFUSCATED)) / num_words,
        addressed_share,
        closeness,
        count_chars(ascii_uppercase) / max(count_chars(ascii_letters), 1),
        len(_UPPERCASE_RUN.findall(content)) / num_words,
        count_chars(punctuation) / num_words,
        content.count(b"!") / num_words,
        len(_PUNCTUATION_RUN.findall(content)) / num_words,
        math.log(num_words),
    ]
