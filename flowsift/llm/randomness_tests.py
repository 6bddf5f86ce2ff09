"""A battery of randomness tests for strings that may be keys, in SQL functions only.

Each test gives a z-score that is about standard normal if the symbols were drawn uniformly and independently from the
alphabet of the inferred encoding.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    btrim,
    coalesce,
    exp,
    get,
    lit,
    position,
    regexp_count,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from flowsift.llm.expressions import let, total

# The alphabets of common key encodings, smallest first, each as its character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/", digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_", digits, ascii_uppercase, ascii_lowercase),
}
_CLASS_RUN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"

# The normal tail of Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def run_randomness_tests(token: Column) -> Column:
    """The ``encoding`` of a token of two or more symbols and its ``uniformity``, ``runs`` and ``serial`` z-scores.

    The encoding is the smallest alphabet that holds every symbol. If none does, all fields are null.
    """

    def scores(encoding: Column) -> Column:
        return struct(
            encoding["name"].alias("encoding"),
            _uniformity_z_score(token, encoding.alphabet).alias("uniformity"),
            _runs_z_score(token, encoding).alias("runs"),
            _serial_correlation_z_score(token, encoding.alphabet).alias("serial"),
        )

    known = array(
        *(_encoding_stats(name, classes) for name, classes in ENCODINGS.items())
    )
    return let(
        get(F.filter(known, lambda encoding: btrim(token, encoding.alphabet) == ""), 0),
        scores,
    )


def structure_p_value(scores: Column, length: Column, min_departure: float) -> Column:
    """An upper bound on the chance that a structured string of this length looks as random as the scores say.

    Structure, as in words, paths and counters, is taken to move the z-scores at least ``min_departure * sqrt(length)``
    away from zero. A short string can therefore never be strong evidence of a key.
    """
    distance = sqrt(scores.uniformity**2 + scores.runs**2 + scores.serial**2)
    return coalesce(let(distance - min_departure * sqrt(length), _normal_cdf), lit(1.0))


def apply_benjamini_hochberg(tests: Column, false_discovery_rate: float) -> Column:
    """Those of the structs with ``p_value`` and ``weight`` that the weighted Benjamini-Hochberg procedure accepts."""

    def ratio(test: Column) -> Column:
        return test.p_value / test.weight

    def largest_accepted(step: Column) -> Column:
        ranked = sort_array(transform(tests, ratio))
        return array_max(
            F.filter(ranked, lambda value, index: value <= (index + 1) * step)
        )

    step = try_divide(lit(false_discovery_rate), total(tests["weight"]))
    return let(
        let(step, largest_accepted),
        lambda cutoff: F.filter(tests, lambda test: ratio(test) <= cutoff),
    )


def _encoding_stats(name: str, classes: tuple[str, ...]) -> Column:
    """An encoding, with the chances that two and that three random symbols are of one class."""
    alphabet = "".join(classes)
    shares = [len(symbols) / len(alphabet) for symbols in classes]
    return struct(
        lit(name).alias("name"),
        lit(alphabet).alias("alphabet"),
        lit(sum(share**2 for share in shares)).alias("two_alike"),
        lit(sum(share**3 for share in shares)).alias("three_alike"),
    )


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Pearson's chi-squared over the alphabet, standardised by its exact mean and variance for this length."""
    n = F.length(token).cast("double")
    k = F.length(alphabet)
    squares = total(
        transform(
            split(alphabet, ""),
            lambda symbol: (n - F.length(replace(token, symbol))) ** 2,
        )
    )
    return (k * squares / n - n - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)


def _runs_z_score(token: Column, encoding: Column) -> Column:
    """The number of runs of digits, capitals, small letters and signs. Words have few."""
    steps = F.length(token) - 1
    two = encoding.two_alike
    three = encoding.three_alike
    changes = regexp_count(token, lit(_CLASS_RUN)) - 1
    return (changes - steps * (1 - two)) / sqrt(
        steps * two * (1 - two) + 2.0 * (steps - 1) * (three - two * two)
    )


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    """The correlation of each symbol's place in the alphabet with that of the next."""
    steps, k = F.length(token) - 1, F.length(alphabet)
    centred = transform(
        split(token, ""), lambda symbol: position(symbol, alphabet) - (k + 1) / 2
    )
    products = let(
        centred,
        lambda x: zip_with(
            F.slice(x, 1, steps), F.slice(x, 2, steps), lambda a, b: a * b
        ),
    )
    return total(products) / ((k * k - 1) / 12) / sqrt(steps)


def _normal_cdf(z: Column) -> Column:
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    series = sum(
        coefficient * t**power
        for power, coefficient in enumerate(_TAIL_COEFFICIENTS, 1)
    )
    tail = exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return when(z < 0, tail).otherwise(1 - tail)
