"""SentencePiece encoding and decoding of text columns, with the same results as the sentencepiece library."""

from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    replace,
    when,
)

from flowsift.functions.arrays import run_starts
from flowsift.llm.expressions import null_to_empty
from flowsift.llm.piece_model import SPACE_MARK, PieceModel
from flowsift.llm.prefix_table import PrefixTable
from flowsift.sources.files import FileSystem

# Approximate amount of data a task processes at a time, regardless of the Arrow batch size.
_SLICE_BYTES = 5 << 20
_SLICE_TOKENS = 1 << 20
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a ``.model`` file from any Spark-supported file system. The model is shipped to executors with the tasks."""
    return PieceModel.parse(FileSystem(spark, path).read(path))


def encode_documents(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column computed by ``encode``, replacing any existing column of that name.

    Requires no shuffle. Duplicate rows get identical ids, and empty input produces empty output.
    """
    return docs.withColumn("token_ids", encode(col(text_col), model))


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text of any length as token ids, without truncation or BOS/EOS ids.

    Null and empty texts produce an empty array. Control strings such as ``<s>`` are treated as ordinary text. When
    merge scores tie, the leftmost merge is applied.
    """

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PrefixTable(model)
        unsplittable = _unsplittable_byte_pairs(model)
        for texts in batches:
            chunks = _slice_by_size(texts, pc.binary_length(texts), _SLICE_BYTES)
            yield pa.concat_arrays(
                [_encode_slice(chunk, table, unsplittable) for chunk in chunks]
            )

    normalized = replace(
        make_valid_utf8(null_to_empty(text)), lit(SPACE_MARK), lit(" ")
    )
    prefix = when(lit(model.dummy_prefix) & (text != ""), " ").otherwise("")
    return encode_batches(concat(prefix, normalized).cast("binary"))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null or empty array decodes to an empty string.

    Control ids and null elements produce no output, and each byte id that is not part of a valid UTF-8 sequence
    decodes to U+FFFD. An out-of-vocabulary id raises an error.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces = pa.array(model.surfaces, pa.binary())
        surface_sizes = pc.binary_length(surfaces).to_numpy()
        prefixed_ids = {
            piece_id
            for piece, piece_id in model.pieces.items()
            if model.dummy_prefix and piece[0] == " "
        }

        def decode_row(tokens: np.ndarray, content: bytes) -> str:
            sizes = surface_sizes[tokens]
            start = int(bool(content) and tokens[(sizes > 0).argmax()] in prefixed_ids)
            # A UTF-8 sequence cannot span a control id.
            breaks = [] if sizes.all() else sizes.cumsum()[sizes == 0].clip(start)
            return "".join(
                _decode_utf8(content[begin:end])
                for begin, end in pairwise([start, *breaks, len(content)])
            )

        def decode_slice(id_lists: pa.Array) -> Iterator[str]:
            offsets = np.append(
                0, pc.list_value_length(id_lists).to_numpy().cumsum()
            ).astype(np.int32)
            contents = pc.binary_join(
                pa.ListArray.from_arrays(offsets, surfaces.take(id_lists.flatten())),
                b"",
            )
            return map(
                decode_row,
                np.split(id_lists.flatten().to_numpy(), offsets[1:-1]),
                contents.to_pylist(),
            )

        for batch in batches:
            chunks = _slice_by_size(batch, pc.list_value_length(batch), _SLICE_TOKENS)
            yield pa.concat_arrays(
                [pa.array(decode_slice(chunk), pa.string()) for chunk in chunks]
            )

    return decode_batches(array_compact(coalesce(ids, F.array().cast("array<int>"))))


def _unsplittable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Build a mask, indexed by 16-bit byte pair, of the bytes that can be adjacent within a token or character."""
    unsplittable = np.zeros((256, 256), dtype=bool)
    unsplittable[:, 0x80:0xC0] = True
    for left, right in {
        pair for piece in model.pieces for pair in pairwise(piece.encode())
    }:
        unsplittable[left, right] = True
    return unsplittable.ravel()


def _encode_slice(
    texts: pa.Array, table: PrefixTable, unsplittable: np.ndarray
) -> pa.Array:
    """Split the texts at boundaries that no token can span, and encode each distinct segment once."""
    content = b"".join(texts.to_pylist())
    byte_values = np.frombuffer(content, np.uint8)
    text_starts = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
    is_start = np.zeros(len(content) + 1, dtype=bool)
    is_start[1:-1] = ~unsplittable[
        byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
    ]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
    )

    deduped = segments.dictionary_encode()
    order = pc.sort_indices(deduped.dictionary).to_numpy()
    ids, ends = array("i"), array("i", [0])
    for segment_ids in table.encode_all(
        deduped.dictionary.take(order).to_numpy(zero_copy_only=False)
    ):
        ids.extend(segment_ids)
        ends.append(len(ids))
    encoded = (
        pa.ListArray.from_arrays(np.asarray(ends), np.asarray(ids))
        .take(np.argsort(order))
        .take(deduped.indices)
    )
    return pa.ListArray.from_arrays(
        encoded.offsets.take(np.searchsorted(starts, text_starts)), encoded.values
    )


def _slice_by_size(rows: pa.Array, sizes: pa.Array, target_size: int) -> list[pa.Array]:
    starts = run_starts(sizes.to_numpy().cumsum() // target_size)[1:]
    return [rows[start:end] for start, end in pairwise([0, *starts, len(rows)])]


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
