"""Encoding of whole texts with a BPE tokenizer, and decoding.

Texts are cut into chunks where a rolling hash of their last 32 bytes says
so. A passage that documents share is therefore cut alike in all of them,
and its chunks are encoded once and reused. A cut may fall inside a word,
so the tokens at both of its sides can be wrong. The word around the cut is
encoded anew, over as many chunks as it spans; at the blanks on either side
the new tokens agree with those of the chunks, since no token spans a blank.

Chunks are shared within a task. Sharing them between tasks would shuffle
the tokens of every copy, which costs more than encoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import byte_texts, slices
from halfstar.llm.tokens import word_ids

HASHED_BYTES = 32
CHUNK_BYTES = 512
KEPT_BYTES = 32 << 20
DECODED_TOKENS = 200_000
NO_IDS = np.empty(0, np.uint32)


@cache
def _byte_hashes() -> np.ndarray:
    return np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def chunk_starts(data: np.ndarray, text_starts: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Where chunks start in texts that lie end to end, about one in ``chunk_bytes`` bytes; texts start one too.

    The hash of 32 bytes is built by doubling: that of 2, 4, 8, ... bytes is
    the sum of two halves, the earlier one shifted. No character is cut.
    """
    hashes = _byte_hashes()[data]
    size = 1
    while size < HASHED_BYTES:
        hashes[size:] = hashes[size:] + (hashes[:-size] << np.uint32(size))
        size *= 2
    cuts = np.flatnonzero(hashes < np.uint32((1 << 32) // chunk_bytes)) + 1
    cuts = cuts[cuts < len(data)]
    inside = data[cuts] & 0xC0 == 0x80
    while inside.any():
        cuts[inside] += 1
        cuts = cuts[cuts < len(data)]
        inside = data[cuts] & 0xC0 == 0x80
    # A hash that reaches into the text before is no property of this text.
    own = text_starts[np.searchsorted(text_starts, cuts, side="right") - 1]
    return np.union1d(cuts[cuts - own >= HASHED_BYTES], text_starts)


class _Chunk:
    """A chunk's ids, and its first and last word with the number of their ids; without a blank it is all ``first``."""

    __slots__ = ("ids", "first", "last", "first_ids", "last_ids")

    def __init__(self, chunk: bytes):
        self.first, blank, rest = chunk.partition(b" ")
        self.last = rest.rpartition(b" ")[2] if blank else None


class ChunkEncoder:
    """Encodes texts by chunks, each of which it encodes once while it is in use."""

    def __init__(self, path: str, chunk_bytes: int = CHUNK_BYTES, kept_bytes: int = KEPT_BYTES):
        self.words = word_ids(path)
        self.chunk_bytes, self.kept_bytes = chunk_bytes, kept_bytes
        self.recent: dict[bytes, _Chunk] = {}
        self.older: dict[bytes, _Chunk] = {}
        self.size = self.encoded = 0

    def _ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = self.words.encode(pa.array(texts, pa.binary()).cast(pa.string()))
        return ids, np.concatenate(([0], ends)).astype(np.int64)

    def _chunks(self, chunks: list[bytes]) -> list[_Chunk]:
        """The encoded chunks; those not used for long are forgotten."""
        if self.size > self.kept_bytes:
            self.older, self.recent, self.size = self.recent, {}, 0
        new = []
        for chunk in dict.fromkeys(chunks):
            if chunk not in self.recent:
                known = self.older.get(chunk)
                if known is None:
                    known = _Chunk(chunk)
                    new.append((chunk, known))
                self.recent[chunk] = known
                self.size += 3 * len(chunk)
        if new:
            self.encoded += len(new)
            ids, ends = self._ids([chunk for chunk, _ in new])
            edges = np.diff(self._ids([word for _, c in new for word in (c.first, c.last or b"")])[1]).tolist()
            for at, (_, chunk) in enumerate(new):
                chunk.ids = ids[ends[at] : ends[at + 1]].copy()
                chunk.first_ids, chunk.last_ids = edges[2 * at], edges[2 * at + 1]
        return [self.recent[chunk] for chunk in chunks]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text ends in it."""
        joined = b"".join(texts).replace(b"\n", b" ")
        text_ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        if not joined:
            return NO_IDS, np.zeros(len(texts), np.int64)
        text_starts = np.unique(np.concatenate(([0], text_ends[:-1])))
        starts = chunk_starts(np.frombuffer(joined, np.uint8), text_starts[text_starts < len(joined)], self.chunk_bytes)
        bounds = [*starts.tolist(), len(joined)]
        chunks = self._chunks([joined[a:b] for a, b in zip(bounds, bounds[1:])])

        pieces: list[np.ndarray | None] = []
        piece_ends, places, cut_words = [], [], []
        at = 0
        for stop in np.searchsorted(starts, text_ends).tolist():
            if stop - at == 1:
                pieces.append(chunks[at].ids)
            elif stop > at:
                word = b""  # the word that the cut before this chunk may have split
                for chunk in chunks[at:stop]:
                    if chunk.last is None:
                        word += chunk.first
                        continue
                    places.append(len(pieces))
                    cut_words.append(word + chunk.first)
                    pieces += [None, chunk.ids[chunk.first_ids : len(chunk.ids) - chunk.last_ids]]
                    word = chunk.last
                places.append(len(pieces))
                cut_words.append(word)
                pieces.append(None)
            at = stop
            piece_ends.append(len(pieces))
        if places:
            ids, ends = self._ids(cut_words)
            for n, place in enumerate(places):
                pieces[place] = ids[ends[n] : ends[n + 1]]
        lengths = np.concatenate(([0], np.cumsum([len(p) for p in pieces], dtype=np.int64)))
        return np.concatenate([*pieces, NO_IDS]), lengths[piece_ends]


def _decoded(tokenizer: object, ids: np.ndarray, ends: np.ndarray) -> list[str]:
    """The text of each run of ids, a bounded number of tokens at a time."""
    texts, start, at = [], 0, 0
    while at < len(ends):
        stop = max(at + 1, int(np.searchsorted(ends, start + DECODED_TOKENS, side="right")))
        bounds = [start, *ends[at:stop].tolist()]
        runs = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        texts += tokenizer.decode_batch(runs, skip_special_tokens=False)
        start, at = bounds[-1], stop
    return texts


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], 4 * ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


def encode_texts(documents: DataFrame, tokenizer: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Encode every text; ``tokenizer`` is the file of one that folds case and splits at blanks.

    Returns the input row as the struct ``row``, the number of ``tokens``
    and ``ids``, their ids as little-endian unsigned 32-bit numbers; with
    ``decode`` also ``decoded``, what the ids read as. The ids are those the
    tokenizer gives for the whole text, without special tokens added. A null
    or empty text has no tokens; repeated rows are encoded each for itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, ends = encoder.encode(byte_texts(part.column("text")))
                columns = [part.column("row"), pa.array(np.diff(ends, prepend=0)), _binary(ids, ends)]
                if decode:
                    columns.append(pa.array(_decoded(encoder.words.tokenizer, ids, ends), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", "tokens", "ids"] + ["decoded"] * decode
    packed = documents.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    row = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(run, f"row {row}, tokens long, ids binary" + ", decoded string" * decode)


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null ids read as an empty text.

    Returns the input row as the struct ``row`` beside it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = word_ids(tokenizer).tokenizer
        for batch in batches:
            for part in slices(batch, "ids", 4 << 20):
                runs = byte_texts(part.column("ids"))
                ends = np.cumsum([len(r) // 4 for r in runs], dtype=np.int64)
                texts = _decoded(reader, np.frombuffer(b"".join(runs), "<u4"), ends)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "decoded"])

    packed = encoded.select(F.struct("*").alias("row"), F.col(ids).alias("ids"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, decoded string")
