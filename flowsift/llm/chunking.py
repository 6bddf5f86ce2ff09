"""Document fingerprints from content-defined chunks (FastCDC; Xia et al., USENIX ATC 2016).

Boundaries depend only on the immediately preceding bytes, so an insertion changes only the chunks around it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)

from flowsift.llm.expressions import null_to_empty

_WINDOW = 32
_LENGTH_MASK = (1 << 12) - 1
_BLOCK_BYTES = 1 << 16
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], dtype=np.uint32
)


@dataclass(frozen=True)
class ChunkSizes:
    """Chunk size settings: ``smallest`` to ``largest`` bytes, with a target size of ``2 ** typical_bits``.

    A boundary requires ``normalisation`` more zero bits in the gear hash below the target size, and that many fewer
    from the target size on.
    """

    smallest: int = 16
    typical_bits: int = 6
    largest: int = 256
    normalisation: int = 1

    def __post_init__(self) -> None:
        if (
            not 0
            < self.smallest
            <= 1 << self.typical_bits
            <= self.largest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must rise from 1 to at most {_LENGTH_MASK} bytes"
            )
        if not 0 <= self.normalisation < self.typical_bits:
            raise ValueError("normalisation must be less than typical_bits")


def fingerprint_documents(
    docs: DataFrame, sizes: ChunkSizes = ChunkSizes(), text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``chunks`` column with each row's ``chunk_fingerprint``.

    Requires no shuffle. Identical texts and duplicate rows get the same fingerprint; empty input gives empty output.
    """
    return docs.withColumn("chunks", chunk_fingerprint(col(text_col), sizes))


def chunk_fingerprint(text: Column, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Return the full text's sorted, distinct chunk hashes.

    Each is a bigint of 52 digest bits and 12 bits of length in UTF-8 bytes. Null or empty text gives an empty array.
    """

    @arrow_udf("array<bigint>")
    def fingerprint_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_chunks(content.as_py(), sizes) for content in contents],
            pa.list_(pa.int64()),
        )

    return fingerprint_batch(null_to_empty(text).cast("binary"))


def containment(chunks: Column, other_chunks: Column) -> Column:
    """Return the fraction (0 to 1) of the bytes in ``chunks`` that belong to chunks shared with ``other_chunks``.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    overlap = try_divide(
        _total_chunk_bytes(array_intersect(chunks, other_chunks)),
        _total_chunk_bytes(chunks),
    )
    return coalesce(overlap, (size(other_chunks) == 0).cast("double"))


def fingerprint_text(chunks: Column) -> Column:
    """Format a fingerprint as a string with 16 hex digits per chunk."""
    return lower(
        array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")
    )


def chunk_ends(content: bytes, sizes: ChunkSizes = ChunkSizes()) -> Iterator[int]:
    """Yield the exclusive end offset of each chunk."""
    strict, loose = _find_boundary_candidates(content, sizes)
    min_offset = sizes.smallest - 1
    target_offset = (1 << sizes.typical_bits) - 1
    max_size = sizes.largest
    start = 0
    while start < len(content):
        boundary = strict.find(1, start + min_offset, start + target_offset)
        if boundary < 0:
            boundary = loose.find(1, start + target_offset, start + max_size)
        start = boundary + 1 if boundary >= 0 else min(start + max_size, len(content))
        yield start


def _find_boundary_candidates(
    content: bytes, sizes: ChunkSizes
) -> tuple[bytearray, bytearray]:
    """Return per-byte flags marking where the gear hash meets the strict and the loose boundary condition."""
    strict, loose = bytearray(), bytearray()
    values = np.frombuffer(content, np.uint8)
    for start in range(0, len(values), _BLOCK_BYTES):
        overlap = min(start, _WINDOW - 1)
        hashes = _GEAR.take(values[start - overlap : start + _BLOCK_BYTES])
        # Vectorized rolling hash h = (h << 1) + gear[byte]; each step doubles the window.
        for width in (1, 2, 4, 8, 16):
            hashes[width:] += hashes[:-width] << width
        strict += (
            hashes[overlap:] < 1 << (_WINDOW - sizes.typical_bits - sizes.normalisation)
        ).tobytes()
        loose += (
            hashes[overlap:] < 1 << (_WINDOW - sizes.typical_bits + sizes.normalisation)
        ).tobytes()
    return strict, loose


def _hash_chunks(content: bytes, sizes: ChunkSizes) -> np.ndarray:
    bounds = [0, *chunk_ends(content, sizes)]
    digests = np.array(
        [
            xxhash.xxh3_64_intdigest(content[start:end])
            for start, end in pairwise(bounds)
        ],
        np.uint64,
    )
    return np.unique(digests.view(np.int64) & ~_LENGTH_MASK | np.diff(bounds))


def _total_chunk_bytes(chunks: Column) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
    )
