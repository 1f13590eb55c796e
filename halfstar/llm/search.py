"""Ranked lexical search of a set of queries over all documents.

A first pass counts the corpus: documents, words, and in how many documents
each query term occurs. A second pass searches. Every task builds postings
of the query terms over some documents at a time and goes through each
query term by term, the rarest first, adding what the term gives to an
accumulator per document. As soon as the terms that are left could not lift
a new document to the score of the query's k-th best so far, no accumulator
is added; those there are still get all that is due to them, so their
scores are exact. Each task returns its k best documents per query, and the
best of those are the answer.

The queries are sent to the tasks in blocks of a fixed number of terms.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, cloudpickle
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import byte_texts, slices
from halfstar.llm.decontaminate import words_of

BLOCK_TERMS = 500_000
SEARCHED_BYTES = 32 << 20
MERGED_TASKS = 1000


class QueryBlock:
    """Some queries, their terms numbered, and what they are worth in the corpus."""

    def __init__(self, queries: list[tuple[int, object, set[bytes]]]):
        self.numbers: dict[bytes, int] = {}
        self.queries = [
            (place, name, np.array([self.numbers.setdefault(t, len(self.numbers)) for t in sorted(terms)], np.int64))
            for place, name, terms in queries
        ]

    def known(self, words: list[bytes]) -> np.ndarray:
        """The numbers of the words that are query terms."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        return numbers[numbers >= 0]

    def weigh(self, documents: int, words: int, holders: dict[int, int]) -> None:
        """Set the terms' weights from the corpus, and put each query's terms in order, the rarest first."""
        self.documents, self.words = documents, words
        counts = np.array([holders.get(n, 0) for n in range(len(self.numbers))], np.int64)
        top = 2 * documents + 2
        self.weights = np.array([math.floor(1000 * math.log(top / (2 * n + 1))) for n in counts.tolist()], np.int64)
        useful = (counts > 0) & (self.weights > 0)
        self.queries = [
            (place, name, terms[np.argsort(counts[terms], kind="stable")]) for place, name, terms in self.queries
        ]
        self.queries = [(place, name, terms[useful[terms]]) for place, name, terms in self.queries]

    def damping(self, words: int) -> int:
        """How much a document of so many words weighs against its terms; 100 at the average length."""
        return 50 + 50 * words * self.documents // self.words


class _Postings:
    """For each query term, the documents that hold it and what it adds to their scores."""

    def __init__(self, block: QueryBlock, terms: list[np.ndarray], damping: list[int]):
        size = max(len(terms), 1)
        documents = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        keys, times = np.unique(np.concatenate([*terms, np.empty(0, np.int64)]) * size + documents, return_counts=True)
        own, self.documents = np.divmod(keys, size)
        self.gains = block.weights[own] * (1_000_000_000 * times // (1000 * times + 20 * np.array(damping, np.int64)[self.documents]))
        self.starts = np.searchsorted(own, np.arange(len(block.numbers) + 1))
        self.most = np.zeros(len(block.numbers), np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gains, self.starts[held])


class Searcher:
    """The best documents of each query of a block, over documents that come part by part."""

    def __init__(self, block: QueryBlock, count: int):
        self.block, self.count = block, count
        self.best: list[list[tuple]] = [[] for _ in block.queries]

    def _floor(self, number: int) -> int:
        """The least score that can still enter a query's best documents."""
        best = self.best[number]
        return best[-1][0] if len(best) == self.count else 1

    def _scores(self, terms: np.ndarray, postings: _Postings, size: int, floor: int) -> tuple[np.ndarray, int]:
        """Accumulated scores, exact for every document that can reach the returned floor."""
        scores = np.zeros(size, np.int64)
        left = np.cumsum(postings.most[terms][::-1])[::-1].tolist() + [0]
        growing = True
        for at, term in enumerate(terms.tolist()):
            start, stop = postings.starts[term], postings.starts[term + 1]
            documents, gains = postings.documents[start:stop], postings.gains[start:stop]
            growing = growing and left[at] >= floor
            if growing:
                scores[documents] += gains
                if size > self.count and left[at + 1] < scores.max():
                    floor = max(floor, int(np.partition(scores, -self.count)[-self.count]))
            else:
                live = scores[documents] > 0
                scores[documents[live]] += gains[live]
        return scores, floor

    def search(self, names: list, terms: list[np.ndarray], damping: list[int]) -> None:
        """Search some documents: their ids, their query terms and how long they are."""
        postings = _Postings(self.block, terms, damping)
        for number, (_, _, own) in enumerate(self.block.queries):
            own = own[postings.most[own] > 0]
            if len(own):
                scores, floor = self._scores(own, postings, len(names), self._floor(number))
                places = np.flatnonzero(scores >= floor)
                found = self.best[number] + list(zip(scores[places].tolist(), [names[p] for p in places.tolist()]))
                found.sort(key=lambda f: (-f[0], f[1] is None, f[1] if f[1] is not None else 0))
                self.best[number] = found[: self.count]


def _query_blocks(queries: DataFrame, query: str, text: str, size: int) -> Iterator[QueryBlock]:
    """The queries with their terms, fetched row by row and never more than a block at once."""
    rows = queries.select(F.col(query).alias("query"), F.col(text).cast("string").alias("text")).distinct().orderBy("query")
    block, terms_held = [], 0
    for place, (name, own) in enumerate(groupby(rows.toLocalIterator(), key=lambda r: r["query"])):
        terms = {word for row in own for word in words_of((row["text"] or "").encode())}
        if terms_held + len(terms) > size and block:
            yield QueryBlock(block)
            block, terms_held = [], 0
        block.append((place, name, terms))
        terms_held += len(terms)
    if block:
        yield QueryBlock(block)


def _sent(context: SparkContext, block: QueryBlock) -> Broadcast:
    return context.broadcast(cloudpickle.dumps(block))


def _counted(sent: Broadcast):
    """Count documents (-1), words (-2) and the documents that hold each query term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pickle.loads(sent.value)
        documents = words = 0
        holders = np.zeros(len(block.numbers), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for text in byte_texts(part.column("text")):
                    own = words_of(text)
                    documents += bool(own)
                    words += len(own)
                    holders[block.known(list(set(own)))] += 1
        terms = np.flatnonzero(holders)
        columns = [pa.array([-1, -2, *terms.tolist()]), pa.array([documents, words, *holders[terms].tolist()])]
        yield pa.RecordBatch.from_arrays(columns, ["term", "n"])

    return run


def _searched(sent: Broadcast, count: int, kinds: list[pa.DataType]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pickle.loads(sent.value)
        searcher = Searcher(block, count)
        for batch in batches:
            for part in slices(batch, "text", SEARCHED_BYTES):
                names, terms, damping = [], [], []
                for name, text in zip(part.column("document").to_pylist(), byte_texts(part.column("text"))):
                    words = words_of(text)
                    own = block.known(words)
                    if len(own):
                        names.append(name)
                        terms.append(own)
                        damping.append(block.damping(len(words)))
                searcher.search(names, terms, damping)
        found = [(place, name, *f) for (place, name, _), best in zip(block.queries, searcher.best) for f in best]
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["place", "query", "score", "document"]
        )

    return run


def _best(found: DataFrame, count: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("document"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    count: int = 50,
    document: str = "doc_id",
    text: str = "text",
    query: str = "item_id",
    query_text: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """The ``count`` highest-scoring documents of each query: (query, rank, document, score).

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased. A query's terms count once each. A term is
    worth floor(1000 ln((2 N + 2) / (2 df + 1))), for ``df`` of the ``N``
    documents with any term; what it adds grows with its occurrences in the
    document towards a bound, and more slowly in long documents. Sums are
    64-bit integers. Ranks start at 1; equal scores are ordered by document
    id, null last. Documents with a score of 0 are not found, so null and
    empty texts never are. Queries that repeat an id are one query with the
    terms of all its texts; a query without terms has no rows. Repeated
    documents rank each for itself.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kinds = [queries.schema[query].dataType, documents.schema[document].dataType]
    names = [kind.simpleString() for kind in kinds]
    schema = f"place long, query {names[0]}, score long, document {names[1]}"
    arrow = [pa.int64(), to_arrow_type(kinds[0]), pa.int64(), to_arrow_type(kinds[1])]
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(document).alias("document"), F.col(text).cast("string").alias("text"))
    results = [documents.sparkSession.createDataFrame([], schema)]
    for block in _query_blocks(queries, query, query_text, block_terms):
        counts = texts.select("text").mapInArrow(_counted(_sent(context, block)), "term long, n long")
        counts = {r["term"]: r["n"] for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        if counts.get(-1):
            block.weigh(counts[-1], counts[-2], counts)
            results.append(texts.mapInArrow(_searched(_sent(context, block), count, arrow), schema))
    found = reduce(DataFrame.unionByName, results[1:] or results)
    # Tasks are merged in groups first, so that no task meets the rows of all others at once.
    found = found.withColumn("group", F.floor(F.spark_partition_id() / MERGED_TASKS))
    found = _best(_best(found, count, "place", "group"), count, "place")
    return found.select("query", "rank", "document", "score")
