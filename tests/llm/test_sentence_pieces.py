"""Token ids by distinct chunks against the library's own encoding of whole texts."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from navlake.llm.sentence_pieces import chunks_stand_alone, decoded_texts, encoded_texts, token_digests


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _made_up_texts() -> list:
    """Random texts of letters, marks, spaces and control characters, made up for the test."""
    draw = random.Random(3)
    signs = ["a", "the", " ", " ", "  ", "▁", "\n", "\t", "é", "日本", "🙂", "</s>", "<0x0A>", " ", "é", "\x00", "12", ",", "ing"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(3000)]
    return texts + [None, "", " ", "  ", "a ", " a", "a  ", "▁", "word " * 200_000, "x" * 50_000]


def test_ids_and_texts_are_those_of_the_library(spark, model):
    processor, texts = SentencePieceProcessor(model_proto=model), _made_up_texts()
    rows = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encoded_texts(rows, model)
    got = {r.doc_id: (r.ids, r.text) for r in decoded_texts(encoded, model).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = processor.encode(text or "")
        assert got[k] == (ids, processor.decode(ids) if ids else ""), repr(text)[:200]


def test_digests(spark, model):
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None)], "doc_id long, text string")
    ids = SentencePieceProcessor(model_proto=model).encode("one two")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(1, len(ids), sha(",".join(map(str, ids))), sha("one two"))] * 2 + [(None, 0, sha(""), sha(""))]
    assert sorted(map(tuple, token_digests(rows, model).collect()), key=str) == sorted(want, key=str)
    assert token_digests(rows.limit(0), model).count() == 0


def test_pieces_behind_a_marker_are_noticed(model):
    assert chunks_stand_alone(SentencePieceProcessor(model_proto=model))

    class Crossing:
        get_piece_size = lambda self: 1
        id_to_piece = lambda self, k: "of▁the"

    assert not chunks_stand_alone(Crossing())
