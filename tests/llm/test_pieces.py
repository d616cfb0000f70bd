"""Tests that encoding and decoding match the sentencepiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stageloom.llm.jobs import PIECE_MODEL_FILE, get_tokenizer_path
from stageloom.llm.piece_model import read_piece_model
from stageloom.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    with_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return read_piece_model(get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text("aeinrst ▁\r\n.-=") | st.text(" a"), min_size=1, max_size=5
    )
)
def test_encode_matches_sentencepiece_on_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_on_single_and_concatenated_pieces(
    model, encoder, library
):
    rng = random.Random(0)
    texts = model.texts + [
        "".join(rng.choices(model.texts, k=4)).replace(" ", "") for _ in range(10_000)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_merge_tie_breaking_matches_sentencepiece(encoder, library):
    texts = [
        unit * length + suffix
        for unit in (" ", "a", "-", "ab", "\r")
        for length in range(70)
        for suffix in ("", "the")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(1)
    id_pools = [
        range(3),
        range(3, 259),
        range(259, 32_000),
        [library.piece_to_id("▁"), 259, 3 + ord(" ")],
    ]
    id_lists = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randint(0, 6))]
        for _ in range(5000)
    ]
    decoded = PieceDecoder(model).decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_handles_edge_case_long_and_duplicate_rows(spark, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text(0, 400_000), "x" * 200_000]),
        (4, "one"),
        (None, "no id"),
    ]
    actual = with_pieces(
        with_conflicting_columns(make_df(spark, rows), "ids", "decoded"), model
    ).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)


def test_column_functions_handle_nulls_and_out_of_vocabulary_ids(spark, model):
    ids_df = make_df(
        spark, [(None,), ([],), ([None],), ([-1, 32_000],)], "ids array<int>"
    )
    decoded_df = ids_df.select(decode_pieces(F.col("ids"), model))
    assert [value for (value,) in decoded_df.collect()] == ["", "", " ⁇ ", " ⁇  ⁇ "]
    round_trip_col = decode_pieces(encode_pieces(F.col("text"), model), model)
    assert [
        value
        for (value,) in documents(spark, [None, " a\nb"])
        .select(round_trip_col)
        .collect()
    ] == ["", " a\nb"]


def test_empty_input_returns_no_rows(spark, model):
    assert with_pieces(documents(spark, []), model).collect() == []


def test_rejects_non_bpe_model(tmp_path):
    # Append a trainer spec message that overrides the model type to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(get_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
        + bytes([0x12, 2, 0x18, 1])
    )
    with pytest.raises(ValueError, match="not of the merge type"):
        read_piece_model(str(path))
