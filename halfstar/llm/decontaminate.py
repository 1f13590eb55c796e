"""Search of training documents for passages of benchmark items.

An item's windows of consecutive words are joined to the documents by a
prefix filter. Each window is a set of word shingles ordered by how rare
they are in the corpus; since all of them must be present, the rarest one
is the necessary prefix, and only where it occurs is the window looked for.
Its place in the window fixes where the window would start; that start is
checked against the document's bounds and the words compared one by one.

The benchmark is the query set: it is sent to the tasks in blocks of a
fixed number of windows, each of which passes over all documents.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, cloudpickle
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import byte_texts, slices, written

SHINGLE_WORDS = 5
BLOCK_WINDOWS = 500_000
#: Word characters: digits, letters (A-Z lower-cased) and everything beyond ASCII; the rest separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WindowBlock:
    """Some windows of benchmark items, with their words numbered and their shingles listed."""

    def __init__(self, windows: list[tuple[object, tuple[bytes, ...]]]):
        numbers: dict[bytes, int] = {}
        self.windows: dict[tuple[int, ...], set] = defaultdict(set)
        for item, words in windows:
            self.windows[tuple(numbers.setdefault(w, len(numbers) + 1) for w in words)].add(item)
        self.numbers = numbers
        self.shingles: dict[tuple[int, ...], int] = {}
        for window in self.windows:
            for shingle in self._of(window):
                self.shingles.setdefault(shingle, len(self.shingles))
        self.lengths = sorted({len(s) for s in self.shingles})

    @staticmethod
    def _of(window: tuple[int, ...]) -> list[tuple[int, ...]]:
        size = min(SHINGLE_WORDS, len(window))
        return [window[i : i + size] for i in range(len(window) - size + 1)]

    def numbered(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers; 0 for a word that no window has."""
        number = self.numbers.get
        return np.fromiter((number(w, 0) for w in words), np.int64, len(words))

    def places(self, words: np.ndarray, length: int) -> np.ndarray:
        """Where ``length`` words in a row are all known."""
        known = np.concatenate(([0], np.cumsum(words > 0)))
        return np.flatnonzero(known[length:] - known[:-length] == length) if len(words) >= length else np.empty(0, int)

    def counted(self, documents: Iterator[np.ndarray]) -> Counter:
        """How often each shingle occurs in the documents."""
        found: Counter = Counter()
        for words in documents:
            for length in self.lengths:
                places = self.places(words, length)
                listed = words.tolist() if len(places) else []
                for at in places.tolist():
                    number = self.shingles.get(tuple(listed[at : at + length]))
                    if number is not None:
                        found[number] += 1
        return found

    def order_by_rarity(self, counts: dict[int, int]) -> None:
        """Choose each window's prefix: its rarest shingle in the corpus, the first of equals."""
        self.prefixes: dict[tuple[int, ...], list] = defaultdict(list)
        for window, items in self.windows.items():
            shingles = self._of(window)
            offset = min(range(len(shingles)), key=lambda i: (counts.get(self.shingles[shingles[i]], 0), i))
            # A window whose rarest shingle never occurs is nowhere.
            if counts.get(self.shingles[shingles[offset]], 0):
                self.prefixes[shingles[offset]].append((offset, window, sorted(items, key=str)))
        self.lengths = sorted({len(s) for s in self.prefixes})

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[int, int, list]]:
        """Start, end and items of every window found among a document's words."""
        for length in self.lengths:
            places = self.places(words, length)
            listed = words.tolist() if len(places) else []
            for at in places.tolist():
                for offset, window, items in self.prefixes.get(tuple(listed[at : at + length]), ()):
                    start = at - offset
                    end = start + len(window)
                    if start >= 0 and end <= len(listed) and tuple(listed[start:end]) == window:
                        yield start, end, items


def _window_blocks(benchmark: DataFrame, item: str, text: str, window: int, size: int) -> Iterator[WindowBlock]:
    """The benchmark's windows, fetched item by item and never more than a block at once."""

    def windows() -> Iterator[tuple]:
        for row in benchmark.select(F.col(item), F.col(text).cast("string")).toLocalIterator():
            words = words_of((row[1] or "").encode())
            for at in range(max(1, len(words) - window + 1) if words else 0):
                yield row[0], tuple(words[at : at + window])

    left = windows()
    while block := list(islice(left, size)):
        yield WindowBlock(block)


def _sent(context: SparkContext, block: WindowBlock) -> Broadcast:
    """A block for the tasks, with its class, which the executors need not have."""
    return context.broadcast(cloudpickle.dumps(block))


def _counts(sent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found = pickle.loads(sent.value), Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                found.update(block.counted(block.numbered(words_of(t)) for t in byte_texts(part.column("text"))))
        columns = [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["shingle", "n"])

    return run


def _hits(sent: Broadcast, items_kind: pa.DataType):
    """Add one block's hits: ``hit`` with a bit for each word, their number, and ``items``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pickle.loads(sent.value)
        for batch in batches:
            for part in slices(batch, "text"):
                counts, hits, marked, found = [], [], [], []
                earlier = zip(part.column("hit").to_pylist(), part.column("items").to_pylist())
                for text, (hit, items) in zip(byte_texts(part.column("text")), earlier):
                    words = words_of(text)
                    marks, items = None, set(items)
                    for start, end, own in block.occurrences(block.numbered(words)):
                        if marks is None:
                            marks = np.zeros(len(words), bool)
                        marks[start:end] = True
                        items.update(own)
                    if marks is not None:
                        if hit:
                            marks |= np.unpackbits(np.frombuffer(hit, np.uint8))[: len(words)].astype(bool)
                        hit = np.packbits(marks).tobytes()
                    counts.append(len(words))
                    marked.append(int(np.bitwise_count(np.frombuffer(hit, np.uint8)).sum()) if hit else 0)
                    hits.append(hit)
                    found.append(list(items - {None}))
                columns = [part.column("row"), part.column("text"), pa.array(counts, pa.int64())]
                columns += [pa.array(hits, pa.binary()), pa.array(marked, pa.int64()), pa.array(found, pa.list_(items_kind))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "text", "words", "hit", "hit_words", "items"])

    return run


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item: str = "item_id",
    text: str = "text",
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Mark the words of each document that lie inside a benchmark item's window.

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but not none, is one window. Returns the input row as the struct
    ``row``, its ``text``, the number of ``words``, ``hit`` (packed bits, one
    a word, null where nothing is hit), the number of ``hit_words`` and
    ``items``, the distinct ids of the items found. Null and empty texts have no words. Repeated items count
    once by id; those with a null id hit words but are not listed. An empty
    benchmark hits nothing.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = benchmark.schema[item].dataType
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(text).cast("string").alias("text"))
    found = documents.select(
        F.struct("*").alias("row"),
        F.col(text).cast("string").alias("text"),
        F.lit(0).cast("long").alias("words"),
        F.lit(None).cast("binary").alias("hit"),
        F.lit(0).cast("long").alias("hit_words"),
        F.array().cast(f"array<{kind.simpleString()}>").alias("items"),
    )
    schema = found.schema.simpleString().removeprefix("struct<").removesuffix(">")
    blocks = _window_blocks(benchmark, item, text, window, block_windows)
    for number, block in enumerate(chain([next(blocks, WindowBlock([]))], blocks)):
        counts = texts.mapInArrow(_counts(_sent(context, block)), "shingle long, n long")
        counts = counts.groupBy("shingle").agg(F.sum("n").alias("n")).collect()
        block.order_by_rarity({r["shingle"]: r["n"] for r in counts})
        # Written in between, so that a task never holds two blocks.
        found = (written(found, "hits") if number else found).mapInArrow(_hits(_sent(context, block), to_arrow_type(kind)), schema)
    return found
