"""Near-duplicate detection with SimHash fingerprints, Hamming distance search and connected components."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
)

from flowsift.llm.components import connected_components
from flowsift.llm.expressions import null_to_empty
from flowsift.llm.hamming import BUCKET_ROWS, find_hamming_pairs
from flowsift.llm.joins import join_salted
from flowsift.session import materialize_as_parquet

MAX_BROADCAST_IDS = 1_000_000
_HASH_SEED = 42
_HASHES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprints match within a Hamming distance of ``max_distance``. ``bucket_rows`` only tunes the query plan."""

    shingle_words: int = 3
    max_distance: int = 2
    bucket_rows: int = BUCKET_ROWS


def simhash(text: Column, shingle_words: int = SimHashSettings.shingle_words) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a bigint.

    Each bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. Words are split
    on ASCII whitespace, and only ASCII letters are lowercased. Text with fewer than ``shingle_words`` words forms a
    single shingle. Null text and text with no words have fingerprint zero.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(content.as_py(), shingle_words)
                for content in contents
            ],
            pa.int64(),
        )

    return fingerprint_udf(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in the connected component) for each row.

    Text is read once and never shuffled, and fingerprints are deduplicated before the search. Null and empty texts
    share fingerprint zero, so they are grouped together. Duplicate rows get identical results, and rows with a null ID
    are dropped. Other columns are ignored, and empty input returns an empty result. Each ID must map to a single text.
    """
    doc_id = col(id_col).cast("long")
    hashed = docs.filter(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"),
        simhash(col(text_col), settings.shingle_words).alias("fingerprint"),
    )
    hashed = materialize_as_parquet(hashed, "simhashes")
    nodes = materialize_as_parquet(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-simhashes",
    )

    edges = find_hamming_pairs(nodes, settings.max_distance, settings.bucket_rows)
    edges = edges.join(nodes, "fingerprint").join(
        nodes.toDF("other", "other_node"), "other"
    )
    roots = connected_components(edges.select("node", "other_node"))
    groups = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return join_salted(hashed, groups, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID in each near-duplicate group.

    All columns are preserved, and rows with a null ID are kept. Text is shuffled only if there are more than
    ``MAX_BROADCAST_IDS`` documents to drop.
    """
    groups = near_duplicate_groups(docs, settings, id_col, text_col)
    id_counts = groups.groupBy(
        "doc_id", expr("doc_id = component_id").alias("is_first")
    ).count()
    duplicates = materialize_as_parquet(
        id_counts.filter("NOT is_first OR count > 1"), "near-copies"
    )
    num_ids, num_repeated_canonical_ids = duplicates.agg(
        count("*"), count_if("is_first")
    ).first()

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast(ids) if num_ids <= MAX_BROADCAST_IDS else ids,
            docs[id_col] == ids.doc_id,
            how,
        )

    deduplicated = join_on_id(duplicates, "left_anti")
    if not num_repeated_canonical_ids:
        return deduplicated
    return deduplicated.union(
        join_on_id(duplicates.filter("is_first"), "left_semi").dropDuplicates([id_col])
    )


def _compute_fingerprint(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
