import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from halfstar.llm import simhash
from halfstar.llm.components import connected_components
from halfstar.llm.simhash import close_pairs, first_of_each_group, near_duplicates
from tests.llm.rows import corpus, frame


def plain_fingerprint(text, size=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    """The least index that each value reaches in steps of at most ``distance`` bits."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if group[j] < group[i] and (a ^ b).bit_count() <= distance:
                    group[i], changed = group[j], True
    return group


def test_matches_brute_force(spark):
    rows = corpus()
    found = near_duplicates(frame(spark, rows)).collect()
    prints = {text: plain_fingerprint(text) for _, text in rows}
    distinct = sorted(set(prints.values()))
    group = dict(zip(distinct, plain_groups(distinct, 3)))
    least = {}
    for doc_id, text in rows:
        g = group[prints[text]]
        least[g] = min(least.get(g, doc_id), doc_id)
    expected = sorted((doc_id, prints[text], least[group[prints[text]]]) for doc_id, text in rows)
    assert sorted((r["document"], r["fingerprint"] % 2**64, r["component"]) for r in found) == expected


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_pairs_of_the_gray_order_index(distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for c in centres * 60})
    groups = sorted(rng.randrange(5) for _ in values)
    found = set()
    for a, b in close_pairs(np.array(groups), np.array(values, np.uint64), distance):
        found |= set(zip(a.tolist(), b.tolist()))
    expected = {
        (i, j)
        for j in range(len(values))
        for i in range(j)
        if groups[i] == groups[j] and (values[i] ^ values[j]).bit_count() <= distance
    }
    assert found == expected


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_linked_values(distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(9)]
    values = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(9))) & (2**64 - 1) for c in centres * 40})
    found = simhash.linked(np.zeros(len(values), int), np.array(values, np.uint64), distance)
    assert found.tolist() == plain_groups(values, distance)


def test_a_dense_group_is_searched_by_runs():
    """100,000 fingerprints within three bits of one centre: a plain search would compare billions of pairs."""
    rng = np.random.default_rng(1)
    flips = rng.integers(0, 64, (100_000, 3)).astype(np.uint64)
    values = np.unique(np.bitwise_xor.reduce(np.uint64(1) << flips, axis=1) ^ np.uint64(0x1234567890ABCDEF))
    assert (simhash.linked(np.zeros(len(values), int), values, 3) == 0).all()


def test_large_groups_split_without_losing_a_link(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values]
    table = spark.createDataFrame([(v - (v >> 63 << 64),) for v in set(values)], "fingerprint long")
    groups = simhash._grouped(table, 3, most=0)
    other = groups.select(F.col("fingerprint").alias("other"), "group")
    near = groups.join(other, "group").filter("bit_count(fingerprint ^ other) <= 3 and fingerprint < other")
    expected = sum((a ^ b).bit_count() <= 3 for a in set(values) for b in set(values) if a < b)
    assert near.select("fingerprint", "other").distinct().count() == expected


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    groups = {(r["root"], r["component"]) for r in near_duplicates(frame(spark, rows)).collect()}
    kept = first_of_each_group(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(least for _, least in groups)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 150)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(chain + star + [(7, 7), (200, 199)], "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 199: 199, 200: 199}


def test_no_documents(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
