import math
import os
import random
from itertools import pairwise

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flowsift.llm import queries
from flowsift.llm.piece_codec import decode, encode_documents
from flowsift.llm.piece_model import PieceModel
from flowsift.llm.prefix_table import PrefixTable
from tests.helpers import make_dataframe
from tests.llm.helpers import generate_text, sha256, read_table_rows


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_MODEL_FILE}"
    )


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return queries.piece_model(spark)


def test_job_matches_sentencepiece(spark, typical_dir, library):
    actual = {
        row.doc_id: row[1:]
        for row in queries.piece_round_trips(spark, typical_dir).collect()
    }
    for document in read_table_rows(typical_dir, "documents"):
        ids = library.encode(document["text"])
        assert actual[document["doc_id"]] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids)),
        )


def test_edge_case_encoding_and_decoding_match_sentencepiece(
    spark, scattered, library, model
):
    rng, pieces = random.Random(0), list(model.pieces)
    symbols = [
        " ",
        "  ",
        "▁",
        "\n",
        "\r\n",
        "\t",
        "\0",
        "<s>",
        "<0x41>",
        "<unk>",
        "\ufffd",
        "\ufeff",
        "𝔘",
        "语",
        "=",
        "-",
        "a",
    ]
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 50_000,
        "语言" * 20_000,
        generate_text(100_000, 1),
        generate_text(20_000, 2).replace(" ", ""),
    ]
    texts += [
        char * size + suffix
        for char in " -=*."
        for size in range(1, 70)
        for suffix in ("", "x")
    ]
    texts += [
        "".join(
            rng.choice(rng.choice([pieces, symbols])) for _ in range(rng.randint(1, 30))
        )
        for _ in range(3000)
    ]
    encoded_df = encode_documents(
        make_dataframe(spark, text=texts, token_ids=texts), model
    )
    rows = encoded_df.withColumn("decoded", decode(col("token_ids"), model)).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "") and decoded == library.decode(ids)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, model):
    rng = random.Random(1)
    id_ranges = [
        range(3),
        range(3, 259),
        range(131, 259),
        range(259, 32_000),
        [model.pieces[" "]],
    ]
    sequences = [
        [rng.choice(rng.choice(id_ranges)) for _ in range(rng.randint(0, 8))]
        for _ in range(5000)
    ]
    sequences.append([model.byte_ids[0xC3], 1, model.byte_ids[0xA9]])
    df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None, 300]]], "ids array<int>"
    )
    actual = [row[0] for row in df.select(decode(df.ids, model)).collect()]
    assert actual == [*map(library.decode, sequences), "", library.decode([300])]


def test_empty_input_returns_empty_result(spark, model):
    assert (
        encode_documents(spark.createDataFrame([], "text string"), model).collect()
        == []
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(0, 4), min_size=4
    ),
    st.lists(st.text("ab", max_size=20)),
)
def test_prefix_table_matches_reference_bpe_for_any_scores_and_ties(merges, texts):
    scores = {"a": 0, "b": 0} | merges
    pieces = {piece: piece_id for piece_id, piece in enumerate(scores)}
    for text, ids in zip(
        texts,
        PrefixTable(PieceModel(pieces, scores, [], [], False)).encode_all(texts),
        strict=True,
    ):
        symbols = list(text)
        while (
            max(
                pair_scores := [
                    merges.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ],
                default=-1,
            )
            >= 0
        ):
            index = pair_scores.index(max(pair_scores))
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        assert ids == [pieces[symbol] for symbol in symbols]


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="merge-type"):
        PieceModel.parse(b"")
