"""The prefix trie of conversations: what they share from their first turn on.

A conversation becomes a path, one fixed-size step a turn: a hash of the
role and text, and the text's length. Paths sort so that those with a common
beginning stand together. Splitters drawn from a sample of paths cut this
order into shards of similar size. Only the beginnings of splitters, the
skeleton, can have conversations in several shards; the skeleton is small
and is broadcast. A task walks its sorted shard once and finishes every
other node; for skeleton nodes it returns partial sums, which are added up.

Equal conversations are counted per path first, so however many there are,
they take few rows.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import written

STEP = 24
#: Conversations counted together hold ids of one range of this length.
ID_RANGE = 1024
SHARDS_PER_PARTITION = 2
SAMPLES_PER_SHARD = 20
NO_ENDS = hashlib.sha256().hexdigest()
TURNS = "array<struct<role:string,text:string>>"
NODE = (
    "shard_node long, parent_shard_node long, conversation long, depth long, parent long,"
    " conversations long, children long, leaves long, saved_bytes long, ends_sha256 string"
)
NODE_FIELDS = [field.split()[0] for field in NODE.split(",")]


def gather_turns(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: (conversation, turns), its roles and texts by turn, null first; null becomes empty."""
    said = F.struct(F.col(turn).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"], t["text"]))
    return rows.groupBy(F.col(conversation).alias("conversation")).agg(turns.cast(TURNS).alias("turns"))


def _path(turns: Column) -> Column:
    def step(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        size = F.octet_length(F.encode(text, "UTF-8"))
        return F.concat(F.md5(F.encode(F.concat(F.char_length(role), F.lit(":"), role, text), "UTF-8")), F.lpad(F.hex(size), 16, "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array().cast(TURNS)), step), ""))


def common_steps(a: bytes, b: bytes) -> int:
    """How many steps two paths share from the first on."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * STEP : middle * STEP] == b[low * STEP : middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def splitters(sample: list[bytes], shards: int) -> list[bytes]:
    """At most ``shards - 1`` cuts of the sampled order, each as short as still tells it from the path before it."""
    ordered = sorted(set(sample))
    places = sorted({len(ordered) * n // shards for n in range(1, shards)} - {0, len(ordered)})
    return [ordered[n][: (common_steps(ordered[n - 1], ordered[n]) + 1) * STEP] for n in places]


class Skeleton:
    """The nodes above splitters: all that can hold conversations of several shards. Node 0 is the root."""

    def __init__(self, cuts: list[bytes]):
        self.below: list[dict[bytes, int]] = [{}]
        self.parent, self.depth, self.size = [0], [0], [0]
        for cut in cuts:
            node = 0
            for at in range(0, len(cut) - STEP, STEP):
                step = cut[at : at + STEP]
                if step not in self.below[node]:
                    self.below[node][step] = len(self.below)
                    self.below.append({})
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                    self.size.append(int.from_bytes(step[16:]))
                node = self.below[node][step]

    def rows(self, partial: dict[int, tuple]) -> Iterator[tuple]:
        """Finished skeleton nodes from the sums of their parts: members, least, children, leaves, saved bytes, ends."""
        totals = {n: [*part] for n, part in partial.items()}
        for node in sorted(totals, reverse=True):
            members, _, children, leaves, saved, _ = total = totals[node]
            total[3] = leaves or int(children == 0)
            total[4] = saved + (members - 1) * self.size[node]
            if node:
                above = totals[self.parent[node]]
                above[2:5] = above[2] + 1, above[3] + total[3], above[4] + total[4]
        for node, (members, least, children, leaves, saved, ends) in totals.items():
            parent = totals[self.parent[node]][1] if node else None
            yield node, least, self.depth[node], parent, members, children, leaves, saved, ends or NO_ENDS


class _Node:
    __slots__ = ("skeleton", "size", "members", "least", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, skeleton: int | None, size: int):
        self.skeleton, self.size = skeleton, size
        self.members = self.children = self.leaves = self.saved = 0
        self.least = self.ends = None
        self.waiting: list[tuple] = []  # finished children, which still lack this node's least member


class ShardWalk:
    """Builds the nodes of one shard from its sorted paths, keeping only the open path and its finished siblings."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        self.path, self.open = b"", [_Node(0, 0)]
        self.done: list[tuple] = []

    def _close(self) -> None:
        node = self.open.pop()
        above = self.open[-1] if self.open else None
        ends = node.ends.hexdigest() if node.ends else None
        if node.skeleton is not None:
            if node.members:
                sums = (node.members, node.children, node.leaves, node.saved, ends)
                self.done.append((node.skeleton, None, node.least, None, None, *sums))
        else:
            leaves, saved = node.leaves or 1, node.saved + (node.members - 1) * node.size
            self.done += [(*child[:4], node.least, *child[5:]) for child in node.waiting]
            sums = (node.members, node.children, leaves, saved, ends or NO_ENDS)
            row = (None, above.skeleton, node.least, len(self.open), None, *sums)
            (above.waiting if above.skeleton is None else self.done).append(row)
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved
        if above is not None and node.members:
            above.members += node.members
            above.least = node.least if above.least is None else min(above.least, node.least)

    def add(self, path: bytes, members: int, least: int, ids: str) -> None:
        """Add conversations of one path; those of the same path come in the order of their ids."""
        common = common_steps(self.path, path)
        while len(self.open) > common + 1:
            self._close()
        for at in range(common * STEP, len(path), STEP):
            step, above = path[at : at + STEP], self.open[-1].skeleton
            skeleton = None if above is None else self.skeleton.below[above].get(step)
            self.open.append(_Node(skeleton, int.from_bytes(step[16:])))
        node = self.open[-1]
        node.members += members
        node.least = least if node.least is None else min(node.least, least)
        if node.ends is None:
            node.ends = hashlib.sha256(ids.encode())
        else:
            node.ends.update(b"," + ids.encode())
        self.path = path

    def finish(self) -> None:
        while self.open:
            self._close()


def _dealt(cuts: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [bisect_right(cuts, path) for path in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), *batch.columns], ["shard", *batch.schema.names])

    return run


def _walked(skeleton: Skeleton):
    kinds = [pa.int64()] * 9 + [pa.string()]

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NODE_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, current = ShardWalk(skeleton), None
        for batch in batches:
            fields = ("shard", "path", "members", "least", "ids")
            for shard, *group in zip(*(batch.column(c).to_pylist() for c in fields)):
                if shard != current:
                    walk.finish()
                    yield rows(walk.done)
                    walk, current = ShardWalk(skeleton), shard
                walk.add(*group)
                if len(walk.done) > 10_000:
                    yield rows(walk.done)
                    walk.done = []
        walk.finish()
        yield rows(walk.done)

    return run


def prefix_trie(conversations: DataFrame, conversation: str = "conversation", turns: str = "turns") -> DataFrame:
    """The nodes of the trie that the turns of all conversations form.

    ``turns`` holds structs of role and text. A node is a distinct sequence
    of first turns, the root the empty one; the conversations that begin
    with it are its members. Returns ``conversation`` (the smallest member,
    whose first ``depth`` turns are the node's), ``depth``, ``parent`` (the
    parent's smallest member, null for the root), ``conversations`` (how many
    members), ``children``, ``leaves`` (nodes without children in the
    subtree, itself included), ``saved_bytes`` (what storing or computing
    each text of the subtree once saves, in bytes of its last texts) and
    ``ends_sha256``, a digest of the ids of the members that end here.

    Null roles and texts count as empty, null turns as none. Ids are
    integers; conversations without one take no part, and rows that repeat
    an id are conversations of their own. No conversations, no nodes.
    """
    spark = conversations.sparkSession
    ids = F.col(conversation).cast("long")
    paths = conversations.filter(ids.isNotNull()).select(ids.alias("id"), _path(F.col(turns).cast(TURNS)).alias("path"))
    groups = paths.groupBy("path", F.floor(F.col("id") / ID_RANGE).alias("id_range")).agg(
        F.count("*").alias("members"), F.min("id").alias("least"), F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids")
    )
    groups = written(groups, "paths")

    shards = SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, shards * SAMPLES_PER_SHARD / max(groups.count(), 1))
    sample = groups.select("path") if share == 1 else groups.select("path").sample(share, seed=1)
    cuts = splitters([bytes(r["path"]) for r in sample.collect()], shards)
    skeleton = Skeleton(cuts)

    dealt = groups.mapInArrow(_dealt(cuts), "shard long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in groups.schema))
    dealt = dealt.repartition("shard").sortWithinPartitions("shard", "path", "id_range")
    nodes = written(dealt.mapInArrow(_walked(skeleton), NODE), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("conversations", "children", "leaves", "saved_bytes")]
    parts = nodes.filter("shard_node is not null").groupBy("shard_node").agg(*sums, F.min("conversation").alias("least"), F.max("ends_sha256").alias("ends"))
    partial = {r["shard_node"]: (r["conversations"], r["least"], r["children"], r["leaves"], r["saved_bytes"], r["ends"]) for r in parts.collect()}
    shared = spark.createDataFrame(list(skeleton.rows(partial)), ", ".join(["shard_node long", *NODE.split(",")[2:]]))
    result = [f for f in NODE_FIELDS if "shard_node" not in f]
    parents = F.broadcast(shared.select(F.col("shard_node").alias("parent_shard_node"), F.col("conversation").alias("shared_parent")))
    own = nodes.filter("shard_node is null").join(parents, "parent_shard_node", "left")
    own = own.withColumn("parent", F.coalesce("parent", "shared_parent")).select(result)
    return own.unionByName(shared.select(result))
