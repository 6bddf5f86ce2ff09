"""Word counts and a keyword topic for corpora that come without either, in SQL functions only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    when,
)

from flowsift.llm.expressions import let, null_to_empty

GENERAL = "general"
# Lower-case words that point to a topic.
TOPIC_KEYWORDS = {
    "commerce": (
        "cart",
        "checkout",
        "discount",
        "invoice",
        "price",
        "refund",
        "shipping",
    ),
    "health": (
        "clinical",
        "diagnosis",
        "disease",
        "patient",
        "symptoms",
        "therapy",
        "vaccine",
    ),
    "legal": (
        "copyright",
        "court",
        "liability",
        "license",
        "licensed",
        "rights",
        "warranty",
    ),
    "news": (
        "election",
        "government",
        "minister",
        "parliament",
        "police",
        "reporter",
        "spokesperson",
    ),
    "science": (
        "equation",
        "experiment",
        "hypothesis",
        "molecule",
        "proof",
        "species",
        "theorem",
    ),
    "software": (
        "api",
        "compiler",
        "database",
        "password",
        "python",
        "server",
        "token",
    ),
    "sports": (
        "championship",
        "coach",
        "football",
        "league",
        "playoff",
        "stadium",
        "tournament",
    ),
}


def word_count(text: Column) -> Column:
    """The number of stretches between white space; 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("long")


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """The topic with the most distinct keywords in a whole text; the first listed on a tie, ``general`` without any."""

    def best(found: Column) -> Column:
        votes = [
            struct(
                size(array_intersect(found, lit(list(words)))).alias("hits"),
                lit(-place).alias("precedence"),
                lit(topic).alias("topic"),
            )
            for place, (topic, words) in enumerate(keywords.items())
        ]
        return when(size(found) > 0, array_max(array(*votes)).topic).otherwise(GENERAL)

    known = sorted({word for words in keywords.values() for word in words})
    return let(
        array_intersect(
            split(lower(null_to_empty(text)), r"[\s\p{Punct}]+"), lit(known)
        ),
        best,
    )
