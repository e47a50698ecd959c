"""Token ids of whole texts by a SentencePiece model, and texts from ids.

In most models no piece holds a space marker behind another character.  A text then falls into
chunks that can be encoded on their own, each the spaces before a word and the word.
Every task keeps a table of the distinct chunks it has met, encodes each of
them once and joins their ids back by position.  Texts in which words recur, as they do in any
language, are encoded several times faster and get the ids that the library gives for the whole text.
A model with other pieces gets whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_MARK = "▁"
_BLOCK_BYTES = 4 << 20
#: Distinct chunks that a task keeps; beyond them it starts its table anew.
_MOST_CHUNKS = 1 << 20


def encoded_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text): the ids of its whole text.

    ``model`` is the content of a model file.  Ids are those of the library's ``encode`` without
    begin and end.  A null or empty text has none; repeated rows and null
    doc_ids stay; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
            for low, high in _parts(pc.binary_length(texts).to_numpy(), _BLOCK_BYTES):
                ids = table.encode(texts.slice(low, high - low))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), ids], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decoded_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) for every row of ``encoded`` (doc_id, ids), by the library's ``decode``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy()
            for low, high in _parts(lengths, _BLOCK_BYTES // 4):
                part = batch.slice(low, high - low)
                ids, ends = part.column("ids").flatten().to_numpy().tolist(), [0, *np.cumsum(lengths[low:high]).tolist()]
                texts = [processor.decode(ids[a:b]) if a < b else "" for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def token_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``documents``, to compare tokenizations without storing them."""
    hexed = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return decoded_texts(encoded_texts(documents, model), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hexed(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        hexed(F.col("text")).alias("decoded_sha256"),
    )


def _parts(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Successive row ranges of about ``most`` in size; a larger row is a range of its own."""
    ends, low = np.cumsum(sizes, dtype=np.int64), 0
    while low < len(sizes):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + most, "right")))
        yield low, high
        low = high


def chunks_stand_alone(processor: SentencePieceProcessor) -> bool:
    """Whether a text's chunks can be encoded apart: no piece goes on behind a marker, and spaces stay as they are."""
    pieces = (processor.id_to_piece(k) for k in range(processor.get_piece_size()))
    probe = "  a  b c "
    return all(_MARK not in p.lstrip(_MARK) and " " not in p for p in pieces) and processor.decode(processor.encode(probe)) == probe


class ChunkTable:
    """The distinct chunks met so far and the ids of each.

    A chunk is kept without its first space, which encoding puts before every text anyway.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._apart = chunks_stand_alone(self._processor)
        self._clear()

    def _clear(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text of a large_string array without nulls."""
        chunks, first = self._split(texts)
        coded = chunks.dictionary_encode()
        ids = self._look_up(coded.dictionary).take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends[first]), ids.flatten())

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if len(self._chunks) > _MOST_CHUNKS:
            self._clear()
        at = pc.index_in(chunks, value_set=self._chunks)
        new = chunks.filter(pc.is_null(at))
        if len(new):
            texts = new.to_pylist()
            ids = self._processor.encode(texts, num_threads=1)
            if "" in texts:
                ids[texts.index("")] = self._lone_space()
            places = np.arange(len(self._chunks), len(self._chunks) + len(new), dtype=np.int32)
            at = pc.replace_with_mask(at, pc.is_null(at), pa.array(places))
            self._chunks = pa.concat_arrays([self._chunks, new])
            self._ids = pa.concat_arrays([self._ids, pa.array(ids, self._ids.type)])
        return self._ids.take(at)

    def _lone_space(self) -> list[int]:
        """Ids of one space at the end of a text; alone it would count as an empty text."""
        return self._processor.encode("a ")[len(self._processor.encode("a")) :]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The chunks of all texts, and where each text's chunks begin (with one more entry at the end)."""
        if not self._apart:
            some = pc.greater(pc.binary_length(texts), 0)
            return texts.filter(some), np.concatenate([[0], np.cumsum(some.to_numpy(zero_copy_only=False))])
        texts = pc.replace_substring(texts, _MARK, " ")  # both stand for a space
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        begins = bounds[:-1][np.diff(bounds) > 0]
        space = data == 32
        cut = space.copy()  # a space behind another character begins a chunk
        cut[1:] &= ~space[:-1]
        cut[begins] = False
        chunk = cut.copy()
        chunk[begins] = True
        at = np.flatnonzero(chunk)
        kept = np.concatenate([[0], np.cumsum(~cut)])
        ends = np.append(kept[at], kept[-1]).astype(np.int64)
        chunks = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data[~cut]))
        return chunks, np.searchsorted(at, bounds)
