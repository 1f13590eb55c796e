"""Removal of passages that repeat, found as runs of consecutive sentences.

For every sentence, the shortest runs of sentences that begin or end with it
and reach a number of words are hashed; those inside a longer passage cover
all of it. The hashes of all documents are range-partitioned and sorted
with their places, so one pass finds every place after a run's first one;
a run that spans partitions is settled from the rows at their edges. The
sentences under such places are removed; the first copy of a passage stays.

Long sentences count as several: they are cut at words that hash lower than
those around them, so the same words are cut alike in any surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import byte_texts, slices, written

#: Marks beyond ASCII that end a sentence, and the bytes they begin with.
MARKS = [m.encode() for m in "。！？｡।॥؟۔።။។།"]
MARK, LEADS = b"|".join(MARKS), b"".join({m[:1] for m in MARKS})
#: A sentence with the marks and blanks that end it.
SENTENCE = re.compile(
    rb"(?:[^.!?\n%b]+|(?!%b)[%b])+(?:[.!?\n\s]+|%b)*|(?:[.!?\n\s]+|%b)+" % (LEADS, MARK, LEADS, MARK, MARK)
)
#: Letters of scripts without blanks between words: Chinese and Japanese, about two a word;
#: Thai, Lao, Tibetan, Burmese and Khmer, about four.
IDEOGRAPH = rb"[\xe3-\xe9][\x80-\xbf]{2}|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
SYLLABIC = rb"\xe0[\xb8-\xbf][\x80-\xbf]|\xe1[\x80\x81\x9e\x9f][\x80-\xbf]|\xe1\x82[\x80-\x9f]"
UNSPACED = re.compile(rb"(%b)|%b" % (IDEOGRAPH, SYLLABIC))
#: Such a letter, or a word of another script.
UNIT = re.compile(
    rb"%b|%b|(?:[^\s\xe0\xe1\xe3-\xe9\xf0]+|\xe0[\x80-\xb7]|\xe1(?:\x82[\xa0-\xbf]|[\x83-\x9d\xa0-\xbf])|\xf0[\x80-\x9f])+|\S"
    % (IDEOGRAPH, SYLLABIC)
)
#: Sentences of so many words or unspaced letters are cut; a cut's word hashes lowest among REACH on either side.
LONG = 20
REACH = 4
PLACE = ["document", "key", "position", "sentences"]
RUN = ["hash_a", "hash_b", *PLACE]


def _cut(sentence: bytes) -> list[bytes]:
    """The parts of a long sentence."""
    units = list(UNIT.finditer(sentence.lower()))
    if len(units) < LONG:
        return [sentence]
    hashes = [xxhash.xxh3_64_intdigest(u[0]) for u in units]
    cuts = [0]
    for i in range(1, len(units)):
        own = hashes[i]
        if own <= min(hashes[i : i + REACH + 1]) and (i == 1 or own < min(hashes[max(1, i - REACH) : i])):
            cuts.append(units[i].start())
    return [sentence[a:b] for a, b in zip(cuts, [*cuts[1:], len(sentence)])]


def sentences_of(text: bytes) -> list[bytes]:
    """The text cut into sentences, long ones into parts; joined, they are the text again."""
    # A shorter sentence has too few bytes for the words of a long one.
    return [part for s in SENTENCE.findall(text) for part in (_cut(s) if len(s) >= 2 * LONG - 1 else [s])]


def word_count(sentence: bytes) -> float:
    """The number of words; letters of scripts without blanks count as parts of words."""
    letters = UNSPACED.findall(sentence)
    if not letters:
        return len(sentence.split())
    ideographs = sum(map(bool, letters))
    return len(UNIT.findall(sentence)) - len(letters) + ideographs / 2 + (len(letters) - ideographs) / 4


def _runs(least: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                digests, positions, lengths, counts = [], [], [], []
                for text in byte_texts(part.column("text")):
                    sentences = sentences_of(text.lower())
                    hashes = [xxhash.xxh3_128_digest(b" ".join(s.split())) for s in sentences]
                    unspaced = UNSPACED.search(text)
                    words = [word_count(s) if unspaced else len(s.split()) for s in sentences]
                    before, end, size = len(positions), 0, 0
                    for start, own in enumerate(words):
                        while end < len(words) and (size < min_words or end - start < least):
                            size += words[end]
                            end += 1
                        if size < min_words or end - start < least:
                            break
                        digests.append(xxhash.xxh3_128_digest(b"".join(hashes[start:end])))
                        positions.append(start)
                        lengths.append(end - start)
                        size -= own
                    begun, start, size = dict(zip(positions[before:], lengths[before:])), 0, 0
                    for end, own in enumerate(words, 1):
                        size += own
                        while end - start > least and size - words[start] >= min_words:
                            size -= words[start]
                            start += 1
                        if size >= min_words and end - start >= least and begun.get(start) != end - start:
                            digests.append(xxhash.xxh3_128_digest(b"".join(hashes[start:end])))
                            positions.append(start)
                            lengths.append(end - start)
                    counts.append(len(positions) - before)
                hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                row = pa.array(np.repeat(np.arange(part.num_rows), counts))
                columns = [pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy())]
                columns += [part.column(n).take(row) for n in ("document", "key")]
                columns += [pa.array(positions, pa.int32()), pa.array(lengths, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, RUN)

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of a run after its first place, from a sorted partition.

    The partition's first row may repeat a run of an earlier partition: it
    comes out as ``open``, and the first place of the last run as ``last``.
    """

    def emit(rows: pa.RecordBatch, kind: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array([kind] * rows.num_rows, pa.string())], [*RUN, "kind"])

    first = None  # the first place of the current run
    for batch in batches:
        if not batch.num_rows:
            continue
        if first is None:
            yield emit(batch.slice(0, 1), "open")
            rows = batch
        else:
            rows = pa.Table.from_batches([first, batch]).combine_chunks().to_batches()[0]
        a, b, key, position = (rows.column(n).to_numpy() for n in ("hash_a", "hash_b", "key", "position"))
        starts = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        own = np.maximum.accumulate(np.where(starts, np.arange(len(a)), 0))
        # A row that is stored twice is no repeat of itself.
        repeated = (key != key[own]) | (position != position[own])
        yield emit(rows.filter(pa.array(repeated)), "repeat")
        first = rows.slice(int(own[-1]), 1)
    if first is not None:
        yield emit(first, "last")


def repeated_runs(
    documents: DataFrame, least: int = 2, min_words: int = 20, document: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every place (document, key, position, sentences) where a run of sentences occurs after its first place.

    A run has at least ``least`` sentences and ``min_words`` words; places
    are ordered by document id, null first, and position. White space and
    the case of A-Z do not matter. The parts of long sentences count as
    sentences (see ``sentences_of``).
    """
    rows = documents.select(F.col(document).alias("document"), F.xxhash64(document, text).alias("key"), F.col(text).cast("string").alias("text"))
    kind = documents.schema[document].dataType.simpleString()
    schema = f"hash_a long, hash_b long, document {kind}, key long, position int, sentences int"
    runs = written(rows.mapInArrow(_runs(least, min_words), schema), "runs")
    ordered = runs.repartitionByRange(*RUN[:5]).sortWithinPartitions(*RUN[:5])
    found = written(ordered.mapInArrow(_repeats, f"{schema}, kind string"), "repeated-runs")

    # One row of each kind a partition.
    place = F.struct("document", "key", "position")
    earlier = found.filter("kind = 'last'").groupBy("hash_a", "hash_b").agg(F.min(place).alias("first"))
    continued = found.filter("kind = 'open'").join(earlier, ["hash_a", "hash_b"]).filter(F.col("first") < place)
    return found.filter("kind = 'repeat'").select(*PLACE).unionByName(continued.select(*PLACE))


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            results = []
            for text, places in zip(byte_texts(part.column("text")), part.column("places").to_pylist()):
                removed, spans = 0, 0
                if places:
                    sentences = sentences_of(text)
                    covered = np.zeros(len(sentences) + 2, bool)
                    for place in places:
                        covered[place["position"] + 1 : place["position"] + place["sentences"] + 1] = True
                    spans = int((covered[1:] & ~covered[:-1]).sum())
                    kept = b"".join(s for s, gone in zip(sentences, covered[1:]) if not gone)
                    removed, text = len(text) - len(kept), kept
                results.append((text, removed, spans))
            kept, removed, spans = zip(*results)
            columns = [part.column("row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed), pa.array(spans)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "kept_text", "removed_bytes", "removed_spans"])


def drop_repeated_passages(documents: DataFrame, document: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Every document without the sentences that repeat a passage seen earlier.

    Takes the options of ``repeated_runs``. Returns the input row as the
    struct ``row``, the remaining ``kept_text`` and the ``removed_bytes``
    and ``removed_spans``. A null text is empty; rows that repeat an id and
    text are one document and keep the same sentences.
    """
    places = repeated_runs(documents, document=document, text=text, **options)
    places = places.distinct().groupBy("document", "key").agg(F.collect_list(F.struct("position", "sentences")).alias("places"))
    rows = documents.select(
        F.xxhash64(document, text).alias("key"), F.col(document).alias("document"),
        F.struct("*").alias("row"), F.col(text).cast("string").alias("text"),
    )
    same = (rows["key"] == places["key"]) & rows["document"].eqNullSafe(places["document"])
    joined = rows.join(places, same, "left").select("row", "text", "places")
    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_remaining, f"row {row}, kept_text string, removed_bytes long, removed_spans long")
