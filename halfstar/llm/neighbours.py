"""Approximate nearest neighbours by cosine, over a graph built by NN-descent.

Vectors start with neighbours found among those on the same side of a few
random planes. Then each round brings every vector's neighbours and those
that name it as theirs together, since a neighbour's neighbour is likely a
neighbour, and compares those that are new there with all others, until
hardly any list of neighbours changes. A search walks the graph greedily: from the best vectors
found so far to their neighbours, until none is better.

Equal vectors, and those that differ by a power of two only, are one node,
whose smallest ids are kept beside it; any number of copies costs no more
than one. The graph is built and walked on
vectors rounded to bytes; the scores returned are computed from the vectors
as given.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as numbers

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import written

NEIGHBOURS = 20
MEMBERS = 40
#: New neighbours that one comparison may bring a member.
OFFERS = 3
PLANE_SETS = 4
BLOCK_ROWS = 200
#: The best vectors that a query remembers; a step expands all new ones among them.
REMEMBERED = 400
BLOCK_QUERIES = 1 << 16


def _usable(vector: Column) -> Column:
    """True for a vector without null or non-finite components that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _scaled(vector: Column) -> Column:
    """The vector times the power of two that brings its largest component to between 1 and 2, which is exact."""
    most = F.array_max(F.transform(vector, F.abs))
    power = F.floor(F.log2(most))
    # The logarithm is rounded, so the power may be one off.
    part = most * F.pow(F.lit(2.0), -power)
    power = power + F.when(part >= 2, 1).when(part < 1, -1).otherwise(0)
    # Inside a function over an array's elements, the factor would be computed for every component.
    both = F.array(F.struct(vector.alias("vector"), F.pow(F.lit(2.0), -power).alias("factor")))
    return F.transform(both, lambda b: F.transform(b["vector"], lambda x: x * b["factor"]))[0]


def distinct_vectors(vectors: DataFrame, identity: str, vector: str, copies: int) -> DataFrame:
    """One row per distinct usable vector: node (its smallest id), ids (its ``copies`` smallest) and the scaled vector.

    Ids are reduced in two steps, so a vector that many rows share never
    gathers all of them at once. Of rows that repeat an id the smallest
    vector takes part, and only vectors of the most frequent length do.
    """
    rows = vectors.select(F.col(identity).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size("vector") == (length["length"] if length else 0)).groupBy("id").agg(F.min("vector").alias("vector"))
    rows = rows.select("id", _scaled(F.col("vector")).alias("vector"))

    def least(ids: Column) -> Column:
        return F.slice(F.sort_array(ids), 1, copies).alias("ids")

    parts = rows.groupBy("vector", F.pmod("id", F.lit(1024)).alias("part")).agg(least(F.collect_list("id")))
    nodes = parts.groupBy("vector").agg(least(F.flatten(F.collect_list("ids"))))
    return nodes.select(F.col("ids")[0].alias("node"), "ids", "vector")


def _units(rounded: list[bytes]) -> np.ndarray:
    """Unit vectors of the rounded ones."""
    vectors, lengths = _whole(rounded)
    return (vectors / lengths[:, None]).astype(np.float32)


def _whole(rounded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The rounded vectors as whole numbers, and their lengths.

    Their products are summed without rounding, so a pair has the same score
    wherever it is compared and is listed once.
    """
    vectors = np.frombuffer(b"".join(rounded), np.int8).reshape(len(rounded), -1)
    exact = np.float32 if vectors.shape[1] * 127**2 < 1 << 24 else np.float64
    vectors = vectors.astype(exact)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _placed(sides: int):
    """Round each vector to bytes and name its side of the random planes, one code a set of planes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").values.to_numpy().reshape(batch.num_rows, -1)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            planes = np.random.default_rng(0).normal(size=(vectors.shape[1], PLANE_SETS * sides))
            bits = (vectors @ planes > 0).reshape(-1, PLANE_SETS, sides)
            codes = bits @ (1 << np.arange(sides)) + (np.arange(PLANE_SETS) << 40)
            columns = [batch.column("node"), pa.array([v.tobytes() for v in np.rint(vectors * 127).astype(np.int8)], pa.binary()), pa.array(list(codes))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "unit", "codes"])

    return run


def _block_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """The nearest neighbours of each row of a block among the others."""
    nodes, (vectors, lengths) = rows["node"].to_numpy(), _whole(rows["unit"].tolist())
    scores = (vectors @ vectors.T / (lengths[:, None] * lengths)).astype(np.float32)
    np.fill_diagonal(scores, -2)
    count = min(NEIGHBOURS, len(nodes) - 1)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    return pd.DataFrame(
        {"node": np.repeat(nodes, count), "other": nodes[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()}
    )


def _nearest(edges: DataFrame) -> DataFrame:
    """The NEIGHBOURS best distinct others of each node, nearest first."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("score", "other")), asc=False), 1, NEIGHBOURS)
    return edges.groupBy("node").agg(best.alias("nearest"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members around each centre, of which one at least is new there.

    Each is offered the best it does not know, if better than its farthest neighbour.
    """

    def compared(rows: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        (vectors, lengths), nodes = _whole(rows.column("unit").to_pylist()), rows.column("member").to_numpy()
        bound, own_hash = rows.column("farthest").to_numpy(), rows.column("hash").to_numpy()
        fresh = rows.column("fresh").to_numpy(zero_copy_only=False)
        known = rows.column("known").flatten().to_numpy().reshape(-1, NEIGHBOURS)
        counts = np.minimum(np.diff(np.append(starts, len(nodes))), MEMBERS)
        for at in range(0, len(starts), 1024):
            own = counts[at : at + 1024]
            places = np.minimum(starts[at : at + 1024, None] + np.arange(MEMBERS), len(nodes) - 1)
            real = np.arange(MEMBERS) < own[:, None]
            block, long = vectors[places], lengths[places]
            scores = (block @ block.transpose(0, 2, 1) / (long[:, :, None] * long[:, None, :])).astype(np.float32)
            better = real[:, :, None] & real[:, None, :] & (scores > bound[places][:, :, None])
            better &= ~np.eye(MEMBERS, dtype=bool) & (fresh[places][:, :, None] | fresh[places][:, None, :])
            group, a, b = np.nonzero(better)
            better[group, a, b] = (known[places[group, a]] != own_hash[places[group, b], None]).all(axis=1)
            scores = np.where(better, scores, -3)
            offered = np.argpartition(-scores, OFFERS, axis=2)[:, :, :OFFERS]
            group, a, offer = np.nonzero(np.take_along_axis(scores, offered, 2) > -3)
            b = offered[group, a, offer]
            columns = [nodes[places[group, a]], nodes[places[group, b]], scores[group, a, b]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "other", "score"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not table.num_rows:
            continue
        rows = table.to_batches()[0]
        centres = rows.column("centre").to_numpy()
        starts = np.flatnonzero(np.append(True, centres[1:] != centres[:-1]))
        if len(starts) > 1:
            yield from compared(rows.slice(0, starts[-1]), starts[:-1])
        held = rows.slice(starts[-1])
    if held is not None:
        yield from compared(held, np.array([0]))


def neighbour_graph(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's nearest others, and the rounded vectors.

    The first has (node, nearest), an array of (score, other), nearest first;
    the second (node, unit).

    ``nodes`` has a row per distinct vector. Rounds end when fewer than one
    in a hundred nodes still finds a better neighbour.
    """
    count = nodes.count()
    sides = max(1, min(30, int(np.log2(max(count, 2) / BLOCK_ROWS)) + 1))
    placed = written(nodes.mapInArrow(_placed(sides), "node long, unit binary, codes array<long>"), "units")
    units = placed.select("node", "unit")

    # Besides, each node is in a random block: it may be alone on its side of all planes.
    drawn = F.pmod(F.xxhash64("node"), F.lit(-(-count // (2 * BLOCK_ROWS)) or 1)) + F.lit(PLANE_SETS << 40)
    coded = placed.select("node", "unit", F.explode(F.concat("codes", F.array(drawn))).alias("code"))
    blocks = coded.groupBy("code").agg(F.ceil(F.count("*") / (2 * BLOCK_ROWS)).alias("blocks"))
    block = F.pmod(F.xxhash64("node", "code"), F.col("blocks")).alias("block")
    started = coded.join(blocks, "code").select("node", "unit", "code", block).groupBy("code", "block")
    edges = started.applyInPandas(_block_neighbours, "node long, other long, score float")
    graph = _nearest(edges).withColumn("fresh", F.transform("nearest", lambda x: x["other"]))
    graph = written(graph, "neighbours")

    for turn in numbers():
        gathered = _gathered(graph, units, turn)
        found = gathered.mapInArrow(_compared, "node long, other long, score float")
        kept = graph.select("node", F.explode("nearest").alias("link")).select("node", "link.other", "link.score")
        known = graph.select("node", F.transform("nearest", lambda x: x["other"]).alias("earlier"))
        others = F.transform("nearest", lambda x: x["other"])
        fresh = F.array_except(others, F.coalesce("earlier", F.array().cast("array<long>"))).alias("fresh")
        graph = _nearest(found.unionByName(kept)).join(known, "node", "left").select("node", "nearest", fresh)
        graph = written(graph, "neighbours")
        if graph.filter(F.size("fresh") > 0).count() * 100 < max(count, 1):
            return graph.select("node", "nearest"), units


def _gathered(graph: DataFrame, units: DataFrame, turn: int) -> DataFrame:
    """The members around each centre that has a new one, with their vectors, sorted by centre.

    A centre's own neighbours come first, then those that name it as theirs:
    the new ones, and others in another random order each round. At most
    MEMBERS of them are kept, before any vector is attached.
    """
    links = graph.select("node", "fresh", F.posexplode("nearest").alias("rank", "link"))
    links = links.select("node", "link.other", "rank", F.array_contains("fresh", F.col("link.other")).alias("fresh"))
    drawn = F.pmod(F.xxhash64("node", "other", F.lit(turn)), F.lit(1 << 20)) + F.when(F.col("fresh"), 0).otherwise(1 << 20)
    around = links.select(F.col("node").alias("centre"), F.col("other").alias("member"), "rank", "fresh").unionByName(
        links.select(F.col("other").alias("centre"), F.col("node").alias("member"), (drawn + NEIGHBOURS).cast("int").alias("rank"), "fresh")
    )
    of_centre = Window.partitionBy("centre")
    # Two in each direction may name the same member, which then counts once.
    first = around.withColumn("place", F.row_number().over(of_centre.orderBy("rank"))).filter(F.col("place") <= 2 * MEMBERS)
    first = first.groupBy("centre", "member").agg(F.min("rank").alias("rank"), F.max("fresh").alias("fresh"))
    first = first.withColumn("place", F.row_number().over(of_centre.orderBy("rank"))).filter(F.col("place") <= MEMBERS)
    first = first.withColumn("any", F.max("fresh").over(of_centre)).filter("any").select("centre", "member", "place", "fresh")

    full = F.size("nearest") == NEIGHBOURS
    # Neighbours are known by short hashes, which differ each round; a member's own fills up a short list.
    hashes = F.transform("nearest", lambda x: F.hash(x["other"], F.lit(turn)))
    hashes = F.slice(F.concat(hashes, F.array_repeat(F.hash("node", F.lit(turn)), NEIGHBOURS)), 1, NEIGHBOURS)
    farthest = F.when(full, F.element_at("nearest", -1)["score"]).otherwise(F.lit(-2.0)).cast("float")
    known = units.join(graph.select("node", farthest.alias("farthest"), hashes.alias("known")), "node")
    known = known.select(F.col("node").alias("member"), "unit", "farthest", F.hash("node", F.lit(turn)).alias("hash"), "known")
    gathered = first.join(known, "member").repartition("centre").sortWithinPartitions("centre", "place")
    return gathered.select("centre", "member", "unit", "farthest", "hash", "known", "fresh")


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cosine of each pair of vectors in double precision."""
    for batch in batches:
        if batch.num_rows:
            a, b = (batch.column(n).flatten().to_numpy().reshape(batch.num_rows, -1) for n in ("query_vector", "vector"))
            a, b = (v / np.abs(v).max(axis=1, keepdims=True) for v in (a, b))
            scores = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("node"), pa.array(scores)], ["query", "node", "score"])


def _reached(sent: Broadcast):
    """Compare each vector with the queries that reached it; keep what is better than the worst they remember."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rounded, worst = sent.value
        vectors = _units(rounded)
        for batch in batches:
            if not batch.num_rows:
                continue
            asking = batch.column("queries")
            places = np.searchsorted(queries, asking.flatten().to_numpy())
            row = np.repeat(np.arange(batch.num_rows), np.diff(asking.offsets.to_numpy()))
            units, nodes = _units(batch.column("unit").to_pylist()), batch.column("node").to_numpy()
            for at in range(0, len(row), 1 << 17):
                q, r = places[at : at + (1 << 17)], row[at : at + (1 << 17)]
                scores = np.einsum("ij,ij->i", vectors[q], units[r])
                better = scores >= worst[q]
                columns = [queries[q[better]], nodes[r[better]], scores[better]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "node", "score"])

    return run


def _walked(starts: DataFrame, links: DataFrame, units: DataFrame) -> DataFrame:
    """Greedy search from each start node: the best nodes found, as (query, node)."""
    context = starts.sparkSession.sparkContext
    asked = sorted((r["node"], bytes(r["unit"])) for r in starts.collect())
    queries, rounded = np.array([n for n, _ in asked], np.int64), [u for _, u in asked]
    worst = np.full(len(queries), -2, np.float32)
    found = starts.select(
        F.col("node").alias("query"), "node", F.lit(1.0).cast("float").alias("score"), F.lit(False).alias("expanded")
    )
    while True:
        frontier = found.filter("not expanded").select("query", "node")
        near = frontier.join(links, "node").select("query", F.explode("near").alias("node")).distinct()
        near = near.join(found.select("query", "node"), ["query", "node"], "left_anti")
        asking = near.groupBy("node").agg(F.collect_list("query").alias("queries")).join(units, "node")
        sent = context.broadcast((queries, rounded, worst))
        better = asking.mapInArrow(_reached(sent), "query long, node long, score float")
        known = found.withColumn("expanded", F.lit(True)).unionByName(better.withColumn("expanded", F.lit(False)))
        # Of equal scores the smaller id is remembered.
        best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "node", "score", "expanded")))
        best = known.groupBy("query").agg(F.slice(best, 1, REMEMBERED).alias("best"))
        rows = best.select("query", F.explode("best").alias("b"))
        found = written(rows.select("query", "b.node", "b.score", "b.expanded"), "found")
        full = found.groupBy("query").agg(F.min("score").alias("worst"), F.count("*").alias("n"))
        for r in full.filter(F.col("n") == REMEMBERED).collect():
            worst[np.searchsorted(queries, r["query"])] = r["worst"]
        if found.filter("not expanded").isEmpty():
            return found.select("query", "node")


def nearest_neighbours(
    vectors: DataFrame, queries: Column, count: int = 5, identity: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row that ``queries`` selects, the ``count`` nearest other rows by cosine, found by greedy graph search.

    ``queries`` is a condition on the column ``id``. Every usable row is a
    candidate; null, zero and non-finite vectors take no part, nor do those
    whose length is not the most frequent one. Queries walk
    the graph in blocks of BLOCK_QUERIES. Returns (query_id, rank from 1,
    id, score), nearest first and ties by smaller id.
    """
    nodes = written(distinct_vectors(vectors, identity, vector, count + 1), "vectors")
    graph, units = neighbour_graph(nodes)
    both = graph.select("node", F.explode("nearest.other").alias("other"))
    both = both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other")))
    links = written(both.groupBy("node").agg(F.collect_set("other").alias("near")), "links")

    own = vectors.select(F.col(identity).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    own = own.filter(queries & _usable(F.col("vector"))).select("id", _scaled(F.col("vector")).alias("vector"))
    asked = own.join(nodes.select("node", "vector"), "vector")
    asked = written(asked.groupBy("id").agg(F.min("node").alias("node")), "queries")
    # Copies search once, from their own node.
    starts = written(asked.select("node").distinct().join(units, "node"), "starts")
    blocks = -(-starts.count() // BLOCK_QUERIES)
    found = None
    for block in range(blocks):
        part = starts.filter(F.pmod(F.xxhash64("node"), F.lit(blocks)) == block)
        walked = _walked(part, links, units)
        found = walked if found is None else found.unionByName(walked)
    if found is None:
        found = starts.select(F.col("node").alias("query"), "node")

    vector_of = nodes.select("node", "vector", "ids")
    start_vectors = found.join(vector_of.select(F.col("node").alias("query"), F.col("vector").alias("query_vector")), "query")
    pairs = start_vectors.join(vector_of, "node").select("query", "query_vector", "node", "vector")
    exact = pairs.mapInArrow(_cosines, "query long, node long, score double")
    rows = asked.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(exact, "query")
    rows = rows.join(nodes.select("node", "ids"), "node").select("query_id", "score", F.explode("ids").alias("id"))
    nearest = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")))
    ranked = rows.filter("id <> query_id").groupBy("query_id").agg(F.slice(nearest, 1, count).alias("nearest"))
    ranked = ranked.select("query_id", F.posexplode("nearest").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.minus")).alias("score"))
