"""Removal of lines that many documents share.

Every line becomes a 128-bit hash with its document and position. These
small rows are range-partitioned by hash and document and sorted, so that
one pass over a partition meets the first occurrence of each line in each
document and counts the documents. A line that spans partitions is settled
from the counts at their edges. Per document, the result is a compressed
bitmap of the lines to keep; texts are not moved to find it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import byte_texts, content_key, slices, written

BLANKS = b" \t\n\x0b\x0c\r"
LINE_FIELDS = ["hash_a", "hash_b", "key_a", "key_b", "position"]
SHARED_FIELDS = ["key_a", "key_b", "position", "hash_a", "hash_b", "documents"]


def line_keys(text: bytes) -> list[bytes]:
    """The lines of a text without white space at their ends and with A-Z lower-cased."""
    return [line.strip(BLANKS) for line in text.lower().split(b"\n")]


def _hashed_lines(min_characters: int):
    def long_enough(key: bytes) -> bool:
        return len(key) >= min_characters and (
            len(key) >= 4 * min_characters or len(key.decode("utf-8", "replace")) >= min_characters
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                digests, positions, counts = [], [], []
                for text in byte_texts(part.column("text")):
                    before = len(positions)
                    for position, key in enumerate(line_keys(text)):
                        if long_enough(key):
                            digests.append(xxhash.xxh3_128_digest(key))
                            positions.append(position)
                    counts.append(len(positions) - before)
                hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                keys = [np.repeat(part.column(k).to_numpy(), counts) for k in ("key_a", "key_b")]
                columns = [hashes[:, 0].copy(), hashes[:, 1].copy(), *keys, np.array(positions, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], LINE_FIELDS)

    return run


def _starts(rows: np.ndarray, previous: np.ndarray | None) -> np.ndarray:
    """Where a row differs from the row before it."""
    changed = np.ones(len(rows), bool)
    changed[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    if previous is not None and len(rows):
        changed[0] = (rows[0] != previous).any()
    return changed


def _shared_lines(min_documents: int):
    """Find lines of many documents in a sorted partition.

    Emits the places of lines found in enough documents. The partition's
    first and last line may go on in a neighbour: for them it also emits the
    number of documents seen here and, where that is too few to decide, the
    places together with the hash.
    """

    def emit(rows: np.ndarray, hashed: bool) -> pa.RecordBatch:
        places = [pa.array(rows[:, i]) for i in (2, 3, 4)]
        hashes = [pa.array(rows[:, i]) if hashed else pa.nulls(len(rows), pa.int64()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*places, *hashes, pa.nulls(len(rows), pa.int64())], SHARED_FIELDS)

    def edge(line: np.ndarray, documents: int) -> pa.RecordBatch:
        values = [None, None, None, int(line[0]), int(line[1]), int(documents)]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in values], SHARED_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``documents`` counts those of the current line so far.
        held = np.empty((0, 5), np.int64)  # rows of the current line, while its documents are too few
        last, documents, first_line = None, 0, True
        for batch in batches:
            rows = np.column_stack([batch.column(n).to_numpy() for n in LINE_FIELDS])
            if not len(rows):
                continue
            new_line = _starts(rows[:, :2], None if last is None else last[:2])
            new_document = _starts(rows[:, :4], None if last is None else last[:4])
            bounds = np.flatnonzero(new_line)
            if last is not None and (not len(bounds) or bounds[0]):
                bounds = np.concatenate(([0], bounds))  # the batch goes on with the line before it
            elif last is not None:
                if first_line:
                    yield edge(last, documents)
                    if len(held):
                        yield emit(held, True)
                held, documents, first_line = held[:0], 0, False
            seen = np.add.reduceat(new_document, bounds, dtype=np.int64)
            seen[0] += documents
            if len(bounds) > 1 and first_line:
                yield edge(rows[0], seen[0])
                if seen[0] < min_documents:
                    yield emit(np.concatenate((held, rows[: bounds[1]])), True)
                    held = held[:0]
            enough = seen >= min_documents
            if enough[0] and len(held):
                yield emit(held, False)
            if enough.any():
                yield emit(rows[np.repeat(enough, np.diff(np.append(bounds, len(rows))))], False)
            if len(bounds) > 1:
                held, first_line = held[:0], False
            tail = rows[bounds[-1] :]
            held = held[:0] if enough[-1] else np.concatenate((held, tail))
            last, documents = rows[-1], int(seen[-1])
        if last is not None:
            yield edge(last, documents)
            if len(held):
                yield emit(held, True)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for positions in batch.column("positions"):
            places = positions.values.to_numpy()
            keep = np.ones((places.max() // 8 + 1) * 8, bool)
            keep[places] = False
            found.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key_a"), batch.column("key_b"), pa.array(found, pa.binary())], ["key_a", "key_b", "keep"]
        )


def keep_bitmaps(
    documents: DataFrame, min_documents: int = 10, min_characters: int = 1, document: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bitmaps of the lines to keep, for each document that holds a line of at least ``min_documents`` documents.

    Lines are compared without white space at their ends and with A-Z
    lower-cased; a compared line of fewer than ``min_characters`` code
    points always stays. Returns (key_a, key_b, keep): the content key of
    the id and text, and zlib-compressed bits, one a line from the first on,
    where 0 drops; lines past the last bit that drops stay. Rows that repeat
    an id and text count as one document. A null text has one empty line.
    """
    keyed = documents.select(*content_key(document, text), F.col(text).cast("string").alias("text"))
    lines = keyed.mapInArrow(_hashed_lines(min_characters), ", ".join(f"{n} long" for n in LINE_FIELDS))
    lines = written(lines, "lines")
    ordered = lines.repartitionByRange(*LINE_FIELDS[:4]).sortWithinPartitions(*LINE_FIELDS)
    shared = ordered.mapInArrow(_shared_lines(min_documents), ", ".join(f"{n} long" for n in SHARED_FIELDS))
    shared = written(shared, "shared-lines")

    # At most two lines a partition, with fewer documents than the bound each.
    at_edges = shared.filter("documents is not null").groupBy("hash_a", "hash_b").agg(F.sum("documents").alias("total"))
    at_edges = at_edges.filter(F.col("total") >= min_documents)
    places = shared.filter("hash_a is null and position is not null").select("key_a", "key_b", "position")
    open_places = shared.filter("hash_a is not null and position is not null")
    places = places.unionByName(open_places.join(at_edges, ["hash_a", "hash_b"], "left_semi").select(*places.columns))
    per_document = places.groupBy("key_a", "key_b").agg(F.collect_set("position").alias("positions"))
    return per_document.mapInArrow(_bitmaps, "key_a long, key_b long, keep binary")


def _without_dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            kept, lines, dropped = [], [], []
            for text, keep in zip(byte_texts(part.column("text")), part.column("keep").to_pylist()):
                own = text.split(b"\n")
                lines.append(len(own))
                if keep is not None:
                    drop = np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(own)] == 0)
                    for place in drop[::-1]:
                        own[place] = None
                    own = [line for line in own if line is not None]
                dropped.append(lines[-1] - len(own))
                kept.append(b"\n".join(own))
            columns = [part.column("row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines), pa.array(dropped)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "kept_text", "lines", "dropped_lines"])


def drop_shared_lines(
    documents: DataFrame, min_documents: int = 10, min_characters: int = 1, document: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document without the lines found in at least ``min_documents`` documents.

    Returns the input row as the struct ``row``, the remaining lines joined
    by line feeds as ``kept_text``, and the counts ``lines`` (before) and
    ``dropped_lines``. A null or empty text has one line, which is empty.
    """
    keep = keep_bitmaps(documents, min_documents, min_characters, document, text)
    keyed = documents.select(
        *content_key(document, text), F.struct("*").alias("row"), F.col(text).cast("string").alias("text")
    )
    joined = keyed.join(keep, ["key_a", "key_b"], "left").select("row", "text", "keep")
    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_without_dropped, f"row {row}, kept_text string, lines long, dropped_lines long")
