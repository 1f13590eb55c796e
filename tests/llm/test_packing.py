import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from halfstar.llm.packing import LevelPacker, pack_documents
from tests.llm.rows import corpus, frame

WINDOW = 256


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_id_once(spark, tokenizer):
    # Special tokens in several cases, made up for the test; only the exact strings are special.
    special = ["<|endoftext|>", "<|ENDOFTEXT|> A", "b<|StartOfText|>C <|startoftext|>."]
    rows = corpus() + [(800 + n, text) for n, text in enumerate(special)]
    pieces = pack_documents(frame(spark, rows), tokenizer, window=WINDOW).collect()
    encode = Tokenizer.from_file(tokenizer).encode
    expected = sorted((i, tuple([*encode(t or "", add_special_tokens=False).ids, 2])) for i, t in rows)

    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        assert len(ids) == p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["document"]].append((p["start"], tuple(ids), p["document_tokens"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= WINDOW
    short = sum(sum(n for _, n in parts) < WINDOW for parts in sequences.values())
    assert short <= 3  # one a partition

    ids_of = dict(expected)
    for document, parts in documents.items():
        if sum(i == document for i, _ in rows) == 1:
            parts.sort()
            assert tuple(x for _, ids, _ in parts for x in ids) == ids_of[document]
            assert {n for *_, n in parts} == {len(ids_of[document])}
    assert sum(len(i) for _, i in expected) == sum(p["length"] for p in pieces)


def test_level_minimises_the_sum_of_squares():
    rng = np.random.default_rng(5)
    packer = LevelPacker(40)
    for document in range(400):
        size = int(rng.integers(1, 40))
        before = packer.windows_at.copy()
        list(packer.add(document, np.zeros(size, np.uint32)))

        def squares(level: int) -> int:
            counts = before.copy()
            if level:
                counts[level] -= 1
            counts[level + size] += 1
            return int((counts[:40] ** 2).sum())

        choices = [0, *[h for h in range(1, 41 - size) if before[h]]]
        assert int((packer.windows_at[:40] ** 2).sum()) == min(map(squares, choices))


def test_no_documents(spark, tokenizer):
    assert pack_documents(frame(spark, []), tokenizer).count() == 0
