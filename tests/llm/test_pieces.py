"""Tests for encoding and decoding against the SentencePiece reference implementation."""

import os
import random
import time

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from postmood.llm.piece_model import BYTE, NORMAL, PieceModel, read_piece_model
from postmood.llm.pieces import Decoder, Encoder, decode_documents, encode_documents
from postmood.llm.queries import PIECE_MODEL_FILE, default_piece_model
from postmood.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model():
    return default_piece_model()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def encode(encoder, texts):
    [(_, ids)] = encoder.encode_batches([pa.record_batch({"text": texts})])
    return ids.to_pylist()


def test_encoding_matches_sentencepiece_on_texts_built_from_vocabulary(
    model, encoder, library
):
    rng = random.Random(1)
    pools = (
        model.pieces,
        [" " * n for n in range(1, 40)],
        "ab=-*.\n\t\0▁é🙂",
        model.pieces[259:600],
    )
    texts = [
        "".join(
            rng.choice(rng.choice(pools)) * rng.choice((1, 1, 1, 7)) for _ in range(8)
        )
        for _ in range(3000)
    ]
    texts += [
        *model.pieces,
        *(character * n for character in " a=." for n in range(70)),
    ]
    assert encode(encoder, texts) == library.encode(texts)


def test_decoding_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(2)
    pools = (
        range(3),
        range(3, 259),
        range(259, 300),
        range(32000),
        [library.piece_to_id("▁")],
    )
    sequences = [
        [rng.choice(rng.choice(pools)) for _ in range(n % 7)] for n in range(5000)
    ]
    decoded = (
        Decoder(model).decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
    )
    assert decoded == [library.decode(ids) for ids in sequences]


def test_encodes_very_long_word_in_linear_time(encoder, library):
    text = (
        generate_text(random.Random(3), 60_000).replace(" ", "")
        + "a" * 100_001
        + " " * 100_000
    )
    start_time = time.process_time()
    ids = encode(encoder, [text])
    assert time.process_time() - start_time < 20
    assert ids == [library.encode(text)]


def test_bpe_merge_order_takes_precedence_over_longest_match():
    pieces = (
        "a",
        "b",
        "c",
        "▁",
        "bc",
        "ab",
        "c▁",
        *(f"<0x{n:02X}>" for n in range(256)),
    )
    piece_types = (NORMAL,) * 7 + (BYTE,) * 256
    tiny_model = PieceModel(
        pieces, tuple(-float(n) for n in range(263)), piece_types, False, "?"
    )
    actual = [
        [pieces[n] for n in ids]
        for ids in encode(Encoder(tiny_model), ["abc", "c abz"])
    ]
    assert actual == [["a", "bc"], ["c▁", "ab", "<0x7A>"]]


def test_encodes_and_decodes_every_row(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(4), 200_000, "bb")]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "other")]
    expected = [
        (n, ids := library.encode(text or ""), library.decode(ids)) for n, text in rows
    ]
    assert_same_rows(
        encode_documents(documents(spark, rows), model, decode=True), expected
    )

    encoded_rows = [row[:2] for row in expected] + [(7, None), (8, [None])]
    decoded_df = decode_documents(
        create_small_df(spark, encoded_rows, "doc_id long, ids array<int>"), model
    )
    assert_same_rows(decoded_df, [row[::2] for row in expected] + [(7, ""), (8, "")])


def test_rejects_non_bpe_models_and_out_of_range_ids(model, tmp_path):
    (tmp_path / "defaults.model").write_bytes(b"")
    with pytest.raises(ValueError, match="not of the merge type"):
        read_piece_model(f"{tmp_path}/defaults.model")
    with pytest.raises(ValueError, match="outside"):
        Decoder(model).decode(pa.array([[32000]]))
