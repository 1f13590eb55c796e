import random
from collections import defaultdict

import numpy as np
import pytest

from halfstar.llm import substrings
from halfstar.llm.substrings import anchors_of, drop_repeated_strings, repeated_ends
from tests.llm.rows import corpus, frame


def brute_force(rows, length):
    texts = {(i, t): (t or "").encode() for i, t in rows}
    places = defaultdict(list)
    for document, text in texts.items():
        for at in range(len(text) - length + 1):
            places[text[at : at + length]].append((document, at))
    gone = {document: np.zeros(len(text) + 2, bool) for document, text in texts.items()}
    for found in places.values():
        for document, at in found if len(found) > 1 else ():
            gone[document][at + 1 : at + length + 1] = True
    results = []
    for document in rows:
        marks, text = gone[document], texts[document]
        kept = bytes(b for b, cut in zip(text, marks[1:]) if not cut)
        results.append((document[0], kept, len(text), len(text) - len(kept), int((marks[1:] & ~marks[:-1]).sum())))
    return sorted(results)


@pytest.mark.parametrize(
    "length, gram, piece, anchor_places", [(60, 16, 1 << 22, 1 << 16), (45, 32, 100, 20), (200, 64, 1 << 22, 1 << 16), (60, 16, 1 << 22, 1)]
)
def test_matches_brute_force(spark, monkeypatch, length, gram, piece, anchor_places):
    monkeypatch.setattr(substrings, "PIECE", piece)
    monkeypatch.setattr(substrings, "CHUNK_ROWS", 50)
    rng = random.Random(length)
    rows = [(i, t[:3000] if t else t) for i, t in corpus(110)]
    rows += [(900 + i, "ab" * rng.randint(20, 200)) for i in range(3)]
    for i in range(30):  # near copies with an edit here and there
        text = list(rows[5][1] + rows[6][1] + rows[9][1])
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = rng.choice("xyzé")
        rows.append((1000 + i, "".join(text)))
    found = drop_repeated_strings(frame(spark, rows), length, gram, anchor_places=anchor_places).collect()
    got = sorted((r["row"]["doc_id"], bytes(r["kept"]), r["bytes"], r["removed_bytes"], r["removed_spans"]) for r in found)
    assert got == brute_force(rows, length)


def test_refined_interleave_finds_all_long_agreements():
    rng = np.random.default_rng(1)
    groups = np.sort(rng.integers(0, 6, 60))
    rows = np.where(rng.random((60, 50)) < 0.06, rng.integers(97, 100, (60, 50)), 96).astype(np.uint8)
    found = repeated_ends(groups, rows, 12)
    for i in range(60):
        others = [j for j in range(60) if j != i and groups[j] == groups[i]]
        for end in range(50):
            window = rows[i, end - 11 : end + 1]
            assert found[i, end] == (end >= 11 and any((rows[j, end - 11 : end + 1] == window).all() for j in others))


def test_every_string_has_an_anchor():
    text = bytes(np.random.default_rng(3).integers(97, 123, 3000, np.uint8))
    places, _ = anchors_of(text, 200, 64)
    assert all(((places >= at) & (places <= at + 136)).any() for at in range(2801))


def test_no_documents(spark):
    assert drop_repeated_strings(frame(spark, [])).count() == 0


def test_no_table_is_left_in_the_catalogue(spark):
    before = {t.name for t in spark.catalog.listTables()}
    assert drop_repeated_strings(frame(spark, corpus(20)), length=40, gram=16).count() == len(corpus(20))
    assert {t.name for t in spark.catalog.listTables()} == before
