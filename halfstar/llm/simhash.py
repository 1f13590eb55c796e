"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Fingerprints within d bits of each other agree on at least one of d + 1
blocks of bits, so they meet in a group keyed by such a block. Inside the
groups, fingerprints are sorted by Gray rank, which puts those with shared
bit patterns side by side. An index over that order keeps, for every run
of fingerprints, the bits all of them share; two runs whose shared bits
already differ in more than d places are dropped together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import byte_texts, content_key, slices, written
from halfstar.llm.components import connected_components

SEED = 42
FAN_OUT = 16
PAIR_BLOCK = 1 << 20
CHUNK_ROWS = 1 << 18
#: Groups of more fingerprints than this are split by a second block.
GROUP_ROWS = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; without words it is zero.

    Words are separated by ASCII white space and A-Z are lower-cased; a text
    of fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    count, ones = len(ends), np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [fingerprint(t, shingle_words) for t in byte_texts(part.column("text"))]
                values = pa.array(np.array(found, np.uint64).view(np.int64))
                rest = [part.column(n) for n in ("key_a", "key_b", "document")]
                yield pa.RecordBatch.from_arrays([*rest, values], ["key_a", "key_b", "document", "fingerprint"])

    return run


def _gray_rank(value: str) -> Column:
    """The place of a 64-bit value in the Gray code's order."""
    rank = F.col(value)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank


def _levels(groups: np.ndarray, values: np.ndarray) -> list[tuple]:
    """Bottom up: per node, the bits set in all and in any value below it, and its first and last group."""
    levels = [(values, values, groups, groups)]
    while len(levels[-1][0]) > FAN_OUT:
        every, some, first, last = levels[-1]
        starts = np.arange(0, len(every), FAN_OUT)
        ends = np.minimum(starts + FAN_OUT, len(every)) - 1
        levels.append(
            (np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), first[starts], last[ends])
        )
    return levels


class Joined:
    """Sets of linked values; ``root`` names the least member of each value's set."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.refresh()

    def refresh(self) -> None:
        """Note for every node of the index the least and greatest root below it."""
        self.extremes = [(self.root, self.root)]
        while len(self.extremes[-1][0]) > FAN_OUT:
            least, most = self.extremes[-1]
            starts = np.arange(0, len(least), FAN_OUT)
            self.extremes.append((np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)))

    def apart(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """False for pairs of nodes that lie in one set already."""
        least, most = self.extremes[level]
        return (least[left] != most[right]) | (most[left] != least[right])

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root != (higher := root[root])).any():
                root = higher
        self.root = root
        self.refresh()


def close_pairs(
    groups: np.ndarray, values: np.ndarray, distance: int, joined: Joined | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs i < j of one group whose values differ in at most ``distance`` bits.

    ``groups`` must be ascending. The index is searched depth first, a slice
    of pairs at a time, so memory is bounded whatever the number of pairs.
    With ``joined``, pairs that lie in one of its sets already are left out,
    whole runs at once.
    """
    levels = _levels(groups, values)
    waiting = [(len(levels) - 1, *np.triu_indices(len(levels[-1][0])))]
    sizes = [1 << 16, *[PAIR_BLOCK // FAN_OUT**2] * len(levels)]
    while waiting:
        level, left, right = waiting.pop()
        if len(left) > (step := sizes[level]):
            waiting.append((level, left[step:], right[step:]))
            left, right = left[:step], right[:step]
        every, some, first, last = levels[level]
        shared = ~(every[left] ^ some[left]) & ~(every[right] ^ some[right])
        differing = np.bitwise_count((every[left] ^ every[right]) & shared)
        near = (differing <= distance) & (last[left] >= first[right])
        if joined:
            near &= joined.apart(level, left, right)
        left, right = left[near], right[near]
        if level == 0:
            apart = left < right
            yield left[apart], right[apart]
            continue
        below = len(levels[level - 1][0])
        a = (left[:, None] * FAN_OUT + np.repeat(np.arange(FAN_OUT), FAN_OUT)).ravel()
        b = (right[:, None] * FAN_OUT + np.tile(np.arange(FAN_OUT), FAN_OUT)).ravel()
        real = (a <= b) & (b < below)
        waiting.append((level - 1, a[real], b[real]))


def linked(groups: np.ndarray, values: np.ndarray, distance: int) -> np.ndarray:
    """For each value the least index linked to it by steps of at most ``distance`` bits inside its group."""
    joined = Joined(len(values))
    for a, b in close_pairs(groups, values, distance, joined):
        if len(a):
            joined.link(a, b)
    return joined.root


def _links(distance: int):
    """Links that connect all close fingerprints of each group: one per fingerprint at most."""

    def links(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        root = linked(groups, values, distance)
        child = np.flatnonzero(root != np.arange(len(values)))
        ends = values[child], values[root[child]]
        return pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            groups = np.concatenate((groups, batch.column("group").to_numpy()))
            values = np.concatenate((values, batch.column("fingerprint").to_numpy().view(np.uint64)))
            if len(groups) >= CHUNK_ROWS:
                whole = int(np.searchsorted(groups, groups[-1]))
                if whole:
                    yield links(groups[:whole], values[:whole])
                    groups, values = groups[whole:], values[whole:]
        if len(groups):
            yield links(groups, values)

    return run


def _edges(width: int, parts: int) -> list[tuple[int, int]]:
    cuts = [round(i * width / parts) for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def _blocks(value: Column, width: int, parts: int) -> Column:
    """The lowest ``width`` bits of a value cut into ``parts`` blocks, each tagged with its number."""
    return F.array(
        *[
            F.shiftrightunsigned(value, low).bitwiseAND((1 << (high - low)) - 1) + F.lit(i << 40)
            for i, (low, high) in enumerate(_edges(width, parts))
        ]
    )


def _without(value: Column, low: int, high: int) -> Column:
    """A 64-bit value with the bits from ``low`` to ``high`` taken out."""
    rest = value.bitwiseAND((1 << low) - 1)
    return rest if high == 64 else rest.bitwiseOR(F.shiftleft(F.shiftrightunsigned(value, high), low))


def _grouped(fingerprints: DataFrame, distance: int, most: int = GROUP_ROWS) -> DataFrame:
    """Fingerprints with a group for each of distance + 1 blocks; any two within the distance share a group.

    A group of over ``most`` fingerprints is replaced by groups that also
    agree on one of as many blocks of the other bits, which holds for any
    two within the distance as well.
    """
    parts, value = distance + 1, F.col("fingerprint")
    grouped = fingerprints.select(value, F.explode(_blocks(value, 64, parts)).alias("group"))
    large = grouped.groupBy("group").count().filter(F.col("count") > most).select("group", F.lit(True).alias("large"))
    if large.isEmpty():
        return grouped
    marked = grouped.join(large, "group", "left")
    finer = F.array()
    for i, (low, high) in enumerate(_edges(64, parts)):
        rest = _blocks(_without(value, low, high), 64 - high + low, parts)
        finer = F.when(F.shiftright("group", 40) == i, rest).otherwise(finer)
    split = marked.filter("large").select(value, "group", F.explode(finer).alias("fine"))
    return marked.filter("large is null").select(value, "group").unionByName(
        split.select(value, F.xxhash64("group", "fine").alias("group"))
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 3, document: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns per row of the input: document, fingerprint (long), component
    (the smallest id that can be reached, its own included), root (a
    fingerprint that names the group) and the content key (key_a, key_b). Null and empty texts have the fingerprint zero and
    are linked like any other; null ids are passed over in the minimum, and
    a component of null ids alone has a null component. Equal fingerprints
    are compared once, however many documents hold them.
    """
    columns = documents.select(*content_key(document, text), F.col(document).alias("document"), F.col(text).cast("string").alias("text"))
    kind = documents.schema[document].dataType.simpleString()
    prints = columns.mapInArrow(_fingerprints(shingle_words), f"key_a long, key_b long, document {kind}, fingerprint long")
    prints = written(prints, "fingerprints")

    distinct = prints.groupBy("fingerprint").agg(F.min("document").alias("least"))
    distinct = written(distinct, "distinct-fingerprints")
    groups = _grouped(distinct, distance).withColumn("rank", _gray_rank("fingerprint"))
    ordered = groups.repartition("group").sortWithinPartitions("group", "rank")
    links = ordered.mapInArrow(_links(distance), "a long, b long")
    components = connected_components(links).withColumnsRenamed({"node": "fingerprint", "component": "root"})

    rooted = distinct.join(components, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.join(least, "root").select("fingerprint", "root", "component")
    return prints.join(named, "fingerprint")


def first_of_each_group(documents: DataFrame, document: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that remain when one of each group of near duplicates stays: the one with the smallest id."""
    found = near_duplicates(documents, document=document, text=text, **options)
    least = found.groupBy("root").agg(F.min(F.struct("document", "key_a", "key_b")).alias("kept")).select("kept.key_a", "kept.key_b")
    keyed = documents.select(F.struct("*").alias("row"), *content_key(document, text))
    return keyed.join(least, ["key_a", "key_b"]).dropDuplicates(["key_a", "key_b"]).select("row.*")
