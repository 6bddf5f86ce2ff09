import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from flowsift.llm.chunking import (
    ChunkSizes,
    chunk_ends,
    chunk_fingerprint,
    containment,
    fingerprint_documents,
    fingerprint_text,
)
from tests.helpers import make_dataframe
from tests.llm.helpers import generate_text


def reference_chunks(content: bytes, sizes: ChunkSizes = ChunkSizes()) -> list[bytes]:
    """Split content into chunks with a byte-by-byte rolling gear hash."""
    chunks, start, gear_hash = [], 0, 0
    for end, value in enumerate(content, 1):
        gear_hash = (2 * gear_hash + xxhash.xxh32_intdigest(bytes([value]))) % 2**32
        size = end - start
        mask_bits = sizes.typical_bits + (
            sizes.normalisation
            if size < 2**sizes.typical_bits
            else -sizes.normalisation
        )
        if (
            size >= sizes.smallest
            and gear_hash >> (32 - mask_bits) == 0
            or size == sizes.largest
            or end == len(content)
        ):
            chunks.append(content[start:end])
            start = end
    return chunks


def shares(spark, pairs: list[tuple]) -> list[float]:
    df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0]
        for row in df.select(
            containment(chunk_fingerprint(df.a), chunk_fingerprint(df.b))
        ).collect()
    ]


@pytest.mark.parametrize(
    "content", [b"", b"a", b"a" * 1000, random.Random(0).randbytes(200_000)], ids=len
)
@pytest.mark.parametrize(
    "sizes", [ChunkSizes(), ChunkSizes(64, 8, 1024, 2)], ids=["small", "large"]
)
def test_chunk_boundaries_match_reference_rolling_hash(content, sizes):
    lengths = [len(chunk) for chunk in reference_chunks(content, sizes)]
    assert list(chunk_ends(content, sizes)) == np.cumsum(lengths).tolist()


def test_normalisation_reduces_chunk_size_variance():
    content = generate_text(30_000, 1).encode()
    raw_std, norm_std = (
        np.diff(list(chunk_ends(content, ChunkSizes(normalisation=level)))).std()
        for level in (0, 2)
    )
    assert norm_std < raw_std / 2


def test_containment_weights_distinct_chunks_by_length(spark):
    pairs = [
        (
            generate_text(300, 1) + "é" * size,
            generate_text(size, 2) + generate_text(300, 1)[size:],
        )
        for size in (0, 7, 100, 900)
    ]
    chunk_sets = [
        [set(reference_chunks(text.encode())) for text in pair] for pair in pairs
    ]
    assert shares(spark, pairs) == pytest.approx(
        [sum(map(len, a & b)) / sum(map(len, a)) for a, b in chunk_sets]
    )


def test_containment_detects_shifted_text_but_not_unrelated_text(spark):
    text = generate_text(2000, 1)
    other_text = generate_text(6000, 2)
    shifted, substring, superstring, unrelated = shares(
        spark,
        [
            (text, "x" + text),
            (text, other_text + text),
            (other_text + text, text),
            (text, other_text),
        ],
    )
    assert (
        shifted > 0.97
        and substring > 0.97
        and 0.2 < superstring < 0.3
        and unrelated == 0
    )


def test_handles_null_empty_long_and_duplicate_texts(spark):
    long_text = generate_text(300_000, 3)
    assert shares(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a"), (long_text, long_text)]
    ) == [1, 0, 0, 1, 1]
    docs_df = make_dataframe(
        spark,
        text=[None, "", long_text, long_text, long_text + "!"],
        chunks=[1, 2, 3, 4, 5],
    )
    fingerprints = [
        row[0]
        for row in fingerprint_documents(docs_df)
        .select(fingerprint_text(col("chunks")))
        .collect()
    ]
    assert (
        fingerprints[0] == fingerprints[1] == ""
        and fingerprints[2] == fingerprints[3] != fingerprints[4]
    )
    assert fingerprint_documents(docs_df.limit(0)).collect() == []
