"""Removal of byte strings that occur more than once in a corpus.

Two equal strings of the given length hold an equal gram whose hash is the
smallest in them, so it is enough to compare the surroundings of such
grams, the anchors. Where whole surroundings are equal, all strings in them
repeat. The others are laid side by side by anchor and merged with a
positional Burrows-Wheeler transform: column by column, the interleave of
the rows is refined by their bytes, which keeps rows with the longest
common past next to each other and says how far back they agree. Rows that
agree for the whole length are repeated intervals. No suffix is sorted, and
columns on which a group agrees cost one comparison.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import SLICE_BYTES, byte_texts, content_key, slices, written
from halfstar.workspace import checkpoint_root

PIECE = 1 << 22
CHUNK_ROWS = 1 << 16
PLACE = ["anchor", "surroundings", "key_a", "key_b", "position"]
#: Places in different surroundings that one task compares for an anchor; those of more frequent anchors are counted.
ANCHOR_PLACES = 1 << 16
SPAN = "key_a long, key_b long, start long, end long"
#: No byte of UTF-8 text has this value.
OUTSIDE = 0xFF


def anchors_of(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some string of ``length`` bytes; the first of equals counts."""
    positions, hashes = [], []
    for at in range(0, max(0, len(text) - length + 1), PIECE):
        hashed = np.frombuffer(text, np.uint8, min(PIECE + length - 1, len(text) - at), at).astype(np.uint64)
        hashed *= np.uint64(0x9E3779B97F4A7C15)
        size = 1
        while size < gram:
            hashed = (hashed[:-size] ^ (hashed[:-size] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashed[size:]
            size *= 2
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(0x94D049BB133111EB)
        least = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashed), dtype=np.uint64)
        width, size = length - gram + 1, 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[: size - width], least[width - size :])
        found = np.unique(least[np.append(True, least[1:] != least[:-1])] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        positions.append(found + at)
        hashes.append(hashed[found])
    if not positions:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, first = np.unique(np.concatenate(positions), return_index=True)
    return places, np.concatenate(hashes)[first]


def _places(length: int, gram: int):
    around = length - gram

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, digests, counts = [], [], []
                for text in byte_texts(part.column("text")):
                    places, hashes = anchors_of(text, length, gram)
                    for p in places.tolist():
                        start = max(0, p - around)
                        digests.append(xxhash.xxh64_intdigest(text[start : p + length], p - start))
                    found.append((hashes.view(np.int64), places))
                    counts.append(len(places))
                keys = [np.repeat(part.column(k).to_numpy(), counts) for k in ("key_a", "key_b")]
                hashes, places = (np.concatenate([f[i] for f in found]) for i in (0, 1))
                columns = [hashes, np.array(digests, np.uint64).view(np.int64), *keys, places]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], PLACE)

    return run


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From places sorted by anchor and surroundings: those whose surroundings repeat, and those to compare.

    A place's neighbours in the order tell whether its surroundings repeat.
    The first place of each surroundings stands for all of them in the
    comparison, unless its anchor has no other place. An anchor may go on in
    a neighbouring partition, so a partition's first and last place are
    compared as well.
    """

    def judged(rows: np.ndarray) -> pa.RecordBatch:
        """Judge all rows but the first and last, which are only neighbours."""
        anchor = rows[1:, 0] == rows[:-1, 0]
        same = anchor & (rows[1:, 1] == rows[:-1, 1])
        whole = np.flatnonzero(same[:-1] | same[1:]) + 1
        compare = np.flatnonzero(~same[:-1] & (anchor[:-1] | anchor[1:])) + 1
        chosen = rows[np.concatenate((whole, compare))]
        kind = np.repeat([True, False], [len(whole), len(compare)])
        return pa.RecordBatch.from_arrays(
            [*(pa.array(chosen[:, i]) for i in (0, 2, 3, 4)), pa.array(kind)], ["anchor", "key_a", "key_b", "position", "whole"]
        )

    def stranger(row: np.ndarray) -> np.ndarray:
        """A place of the same anchor in other surroundings."""
        return np.concatenate((row[:1], ~row[1:2], row[2:]))[None]

    held = None
    for batch in batches:
        rows = np.column_stack([batch.column(n).to_numpy() for n in PLACE])
        if not len(rows):
            continue
        rows = np.concatenate((stranger(rows[0]) if held is None else held, rows))
        # A row stored twice is one place.
        rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))]
        yield judged(rows)
        held = rows[-2:]
    if held is not None:
        yield judged(np.concatenate((held, stranger(held[-1]))))


def _surroundings(length: int, gram: int):
    """The bytes around each place that is to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                keys = zip(part.column("key_a").to_pylist(), part.column("key_b").to_pylist())
                for text, key, places in zip(byte_texts(part.column("text")), keys, part.column("places").to_pylist()):
                    if key != last:  # a document stored twice is compared once
                        for p in places:
                            at = p["position"]
                            own = text[max(0, at - length + gram) : at + length]
                            rows.append((p["anchor"], *key, at, zlib.compress(own, 1)))
                    last = key
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "key_a", "key_b", "position", "bytes"]
                )

    return run


def _strings(length: int, gram: int):
    """Start and hash of every string of ``length`` bytes that holds the gram at one of the places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES // length):
                digests, starts, counts = [], [], []
                for text, places in zip(byte_texts(part.column("text")), part.column("places").to_pylist()):
                    own = {
                        start
                        for p in places
                        for start in range(max(0, p["position"] - length + gram), min(p["position"], len(text) - length) + 1)
                    }
                    digests += [xxhash.xxh3_128_digest(text[start : start + length]) for start in own]
                    starts += own
                    counts.append(len(own))
                hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                keys = [np.repeat(part.column(k).to_numpy(), counts) for k in ("key_a", "key_b")]
                columns = [hashes[:, 0].copy(), hashes[:, 1].copy(), *keys, np.array(starts, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash_a", "hash_b", "key_a", "key_b", "start"])

    return run


def _counted_spans(around: DataFrame, length: int, gram: int) -> DataFrame:
    """Spans of repeated strings around places whose anchors have too many surroundings for one task to compare.

    Every string is counted by its hash, combined before the shuffle, so no
    task holds the places of an anchor.
    """
    strings = around.mapInArrow(_strings(length, gram), "hash_a long, hash_b long, key_a long, key_b long, start long")
    strings = written(strings.withColumn("place", F.xxhash64("key_a", "key_b", "start")), "strings")
    repeated = strings.groupBy("hash_a", "hash_b").agg(F.min("place").alias("least"), F.max("place").alias("most"))
    repeated = repeated.filter("least <> most").select("hash_a", "hash_b")
    found = strings.join(repeated, ["hash_a", "hash_b"], "left_semi")
    return found.select("key_a", "key_b", "start", (F.col("start") + length).alias("end"))


def repeated_ends(groups: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
    """For rows of bytes sorted by group: the columns where ``length`` bytes end that another row of the group has there too.

    ``order`` is the interleave of the rows and ``agree`` the column from
    which a row agrees with the one before it in that order.
    """
    count, width = rows.shape
    columns = np.ascontiguousarray(rows.T)
    order, starts = np.arange(count), np.append(True, groups[1:] != groups[:-1])
    agree = np.where(starts, width + 1, 0)
    number = np.cumsum(starts) - 1
    firsts = np.append(np.flatnonzero(starts), count)
    found = np.zeros((count, width), bool)
    for column in range(width):
        values = columns[column][order]
        differ = np.flatnonzero((values[1:] != values[:-1]) & ~starts[1:]) + 1
        if len(differ):
            touched = np.unique(number[differ])
            sizes = firsts[touched + 1] - firsts[touched]
            old = np.repeat(firsts[touched] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            moved = old[np.lexsort((values[old], number[old]))]
            joined = np.flatnonzero((values[moved[1:]] == values[moved[:-1]]) & (number[moved[1:]] == number[moved[:-1]])) + 1
            fresh = np.full(len(old), column + 1)
            if len(joined):
                # Rows that were apart agree only from where all between them do.
                borders = np.column_stack([moved[joined - 1] + 1, moved[joined] + 1]).ravel()
                fresh[joined] = np.maximum.reduceat(np.append(agree, 0), borders)[::2]
            fresh[starts[old]] = width + 1
            order[old], agree[old] = order[moved], fresh
        if column + 1 >= length:
            long = np.flatnonzero(agree <= column + 1 - length)
            found[order[long], column] = found[order[long - 1], column] = True
    return found


def _compared(length: int, gram: int):
    width = 2 * length - gram

    def spans(rows: pa.RecordBatch) -> pa.RecordBatch:
        positions = rows.column("position").to_numpy()
        starts = np.maximum(positions - length + gram, 0)
        shift = starts - (positions - length + gram)
        block = np.full((len(positions), width), OUTSIDE, np.uint8)
        sizes = np.zeros(len(positions), np.int64)
        for i, packed in enumerate(rows.column("bytes").to_pylist()):
            own = np.frombuffer(zlib.decompress(packed), np.uint8)
            sizes[i] = len(own)
            block[i, shift[i] : shift[i] + len(own)] = own
        ends = repeated_ends(rows.column("anchor").to_numpy(), block, length)
        # Bytes outside a document agree with each other, but are no text.
        column = np.arange(width)
        ends &= (column >= shift[:, None] + length - 1) & (column < (shift + sizes)[:, None])
        padded = np.pad(ends, ((0, 0), (1, 1)))
        row, first = np.nonzero(padded[:, 1:] & ~padded[:, :-1])
        last = np.nonzero(~padded[:, 1:] & padded[:, :-1])[1]
        base = (starts - shift)[row]
        columns = [rows.column("key_a").to_numpy()[row], rows.column("key_b").to_numpy()[row], base + first - length + 1, base + last]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key_a", "key_b", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                table = pa.Table.from_batches([*([held] if held else []), batch.slice(at, CHUNK_ROWS)])
                held = table.combine_chunks().to_batches()[0]
                if held.num_rows >= CHUNK_ROWS:
                    anchors = held.column("anchor").to_numpy()
                    whole = int(np.searchsorted(anchors, anchors[-1]))
                    if whole:
                        yield spans(held.slice(0, whole))
                        held = held.slice(whole)
        if held is not None:
            yield spans(held)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            results = []
            for text, spans in zip(byte_texts(part.column("text")), part.column("spans").to_pylist()):
                kept, end, runs = [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if span[0] > end or not runs:
                        kept.append(text[end : span[0]])
                        runs += 1
                    end = max(end, span[1])
                kept = b"".join(kept) + text[end:]
                results.append((kept, len(text), len(text) - len(kept), runs))
            columns = [pa.array(c, k) for c, k in zip(zip(*results), [pa.binary(), *[pa.int64()] * 3])]
            yield pa.RecordBatch.from_arrays([part.column("row"), *columns], ["row", "kept", "bytes", "removed_bytes", "removed_spans"])


def drop_repeated_strings(
    documents: DataFrame,
    length: int = 200,
    gram: int = 64,
    document: str = "doc_id",
    text: str = "text",
    anchor_places: int = ANCHOR_PLACES,
) -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    All copies go, the first included, and copies may overlap in one
    document; strings never cross documents. ``gram``, a power of two below
    ``length``, is how much two strings must share to be compared. Returns
    the input row as the struct ``row``, the remaining bytes as ``kept`` (a
    character may be cut), and ``bytes``, ``removed_bytes`` and
    ``removed_spans``. A null text is empty. Rows that repeat an id and text
    are one document.
    """
    spark = documents.sparkSession
    keyed = documents.select(*content_key(document, text), F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    # Bucketed by key, so that the documents are joined twice without moving them.
    name = f"llm_documents_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by the same hash first, so that a bucket is one file.
    dealt = keyed.select("key_a", "key_b", "row").repartition(buckets, "key_a", "key_b")
    writer = dealt.write.bucketBy(buckets, "key_a", "key_b")
    writer.option("path", f"{checkpoint_root(spark)}/llm/{name}").saveAsTable(name)
    stored = spark.table(name).withColumn("text", F.col("row")[text].cast("string"))
    # The files are read through the frame; their entry in the catalogue is not needed any more.
    spark.sql(f"DROP TABLE {name}")

    places = keyed.select("key_a", "key_b", "text").mapInArrow(_places(length, gram), ", ".join(f"{c} long" for c in PLACE))
    # Ranges divide an anchor of many places; written first, since finding them reads the places twice.
    ordered = written(places, "places").repartitionByRange(*PLACE).sortWithinPartitions(*PLACE)
    judged = ordered.mapInArrow(_judged, "anchor long, key_a long, key_b long, position long, whole boolean")
    judged = written(judged, "anchors")

    def with_texts(places: DataFrame) -> DataFrame:
        listed = places.groupBy("key_a", "key_b").agg(F.collect_list(F.struct("anchor", "position")).alias("places"))
        return stored.join(listed.hint("merge"), ["key_a", "key_b"]).select("key_a", "key_b", "text", "places")

    compared = judged.filter("not whole")
    frequent = compared.groupBy("anchor").count().filter(F.col("count") > anchor_places).select("anchor")
    frequent = written(frequent, "frequent-anchors")
    counted = None
    if not frequent.isEmpty():
        counted = _counted_spans(with_texts(compared.join(frequent, "anchor", "left_semi")), length, gram)
        compared = compared.join(frequent, "anchor", "left_anti")
    around = with_texts(compared).mapInArrow(
        _surroundings(length, gram), "anchor long, key_a long, key_b long, position long, bytes binary"
    )
    merged = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared(length, gram), SPAN)
    merged = merged if counted is None else merged.unionByName(counted)
    start = F.greatest(F.col("position") - length + gram, F.lit(0)).alias("start")
    whole = judged.filter("whole").select("key_a", "key_b", start, (F.col("position") + length).alias("end"))
    spans = merged.unionByName(whole).groupBy("key_a", "key_b").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    joined = stored.join(spans, ["key_a", "key_b"], "left").select("row", "text", "spans")
    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"row {row}, kept binary, bytes long, removed_bytes long, removed_spans long")
