"""Packing of tokenized documents into training sequences of fixed length.

Documents arrive one at a time. A whole window's worth of tokens fills a
window of its own; the rest goes to the fill level that minimises the sum
of squared counts of partly filled windows per level, which keeps windows
of every fill at hand and so closes most of them exactly. When a partition
ends, the windows still open are emptied, joined and cut anew, so that at
most its last window needs padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import slices
from halfstar.llm.tokens import word_ids

PIECES = (
    "document {kind}, start long, length long, document_tokens long, sequence_id long, offset long, ids binary"
)


class LevelPacker:
    """Online packing by the sum-of-squares rule; pieces are (document, start, tokens of the document, ids)."""

    def __init__(self, window: int, first_sequence: int = 0):
        self.window = window
        self.next_sequence = first_sequence
        self.windows_at = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)

    def _closed(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for document, start, total, ids in pieces:
            yield document, start, len(ids), total, self.next_sequence, offset, ids.tobytes()
            offset += len(ids)
        self.next_sequence += 1

    def _level(self, size: int) -> int:
        """The fill of the window that a piece of ``size`` tokens should join; 0 opens a new one."""
        counts = self.windows_at
        levels = np.flatnonzero(counts[1 : self.window - size + 1]) + 1
        if not len(levels):
            return 0
        # Growth of the sum of squares when a window moves from its level to
        # the level above; a window that is filled leaves the levels.
        growth = 2 * (counts[levels + size] - counts[levels]) + 2 - (levels + size == self.window)
        best = len(levels) - 1 - int(np.argmin(growth[::-1]))
        return int(levels[best]) if growth[best] <= 2 * counts[size] + 1 else 0

    def add(self, document: object, ids: np.ndarray) -> Iterator[tuple]:
        """Place a document; yields the pieces of every window that this fills."""
        total, whole = len(ids), len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield from self._closed([(document, start, total, ids[start : start + self.window])])
        size = total - whole
        if size:
            level = self._level(size)
            pieces = self.open[level].pop() if level else []
            pieces.append((document, whole, total, ids[whole:].copy()))
            self.windows_at[level] -= level > 0
            if level + size == self.window:
                yield from self._closed(pieces)
            else:
                self.open[level + size].append(pieces)
                self.windows_at[level + size] += 1

    def finish(self) -> Iterator[tuple]:
        """Join what the open windows hold and cut it into full windows and one last, shorter one."""
        pieces, room = [], self.window
        for level in sorted(self.open):
            for window in self.open[level]:
                for document, start, total, ids in window:
                    while len(ids):
                        part, ids = ids[:room], ids[room:]
                        pieces.append((document, start, total, part))
                        start, room = start + len(part), room - len(part)
                        if not room:
                            yield from self._closed(pieces)
                            pieces, room = [], self.window
        if pieces:
            yield from self._closed(pieces)
        self.open.clear()
        self.windows_at[:] = 0


def pack_documents(
    documents: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, document: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack every document, its tokens followed by ``end_id``, into sequences of at most ``window`` tokens.

    Returns one row per piece: the document's id, where the piece starts in
    the document, its length, the document's token count, its sequence and
    offset there, and its ids as little-endian unsigned 32-bit numbers. A
    null or empty text is the end token alone. Repeated rows are packed each
    for itself, ids may be null, and an empty table has no pieces. Each scan
    partition packs its own documents, without a shuffle.
    """
    kind = documents.schema[document].dataType.simpleString()
    schema = PIECES.format(kind=kind)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        packer = LevelPacker(window, TaskContext.get().partitionId() << 33)
        done, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.encode(part.column("text"))
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                start = 0
                for name, end in zip(part.column("document").to_pylist(), ends):
                    for piece in packer.add(name, ids[start:end]):
                        done.append(piece)
                        size += piece[2]
                    start = end
                    if size > 1 << 20:
                        yield as_batch(done)
                        done, size = [], 0
        for piece in packer.finish():
            done.append(piece)
            if len(done) >= 10_000:
                yield as_batch(done)
                done = []
        yield as_batch(done)

    as_batch = _batch_maker(documents, document)
    columns = documents.select(F.col(document).alias("document"), F.col(text).cast("string").alias("text"))
    return columns.mapInArrow(pack, schema)


def _batch_maker(documents: DataFrame, document: str) -> Callable[[list[tuple]], pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_type

    kinds = [to_arrow_type(documents.schema[document].dataType), *[pa.int64()] * 5, pa.binary()]
    names = ["document", "start", "length", "document_tokens", "sequence_id", "offset", "ids"]

    def make(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return make
