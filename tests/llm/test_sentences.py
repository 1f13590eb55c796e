import random

import pytest

from halfstar.llm.sentences import drop_repeated_passages, sentences_of, word_count
from tests.llm.rows import corpus, frame


def brute_force(rows, least, min_words):
    """Remove what every run covers in all its places but the first."""
    texts = {(i is not None, i, t) for i, t in rows}
    places, cut = {}, {}
    for document in sorted(texts, key=lambda d: (d[0], d[1] or 0)):
        cut[document] = sentences_of((document[2] or "").encode())
        keys = [tuple(s.lower().split()) for s in cut[document]]
        sizes = [word_count(s) for s in cut[document]]
        for start in range(len(keys)):
            for end in range(start + least, len(keys) + 1):
                if sum(sizes[start:end]) >= min_words:
                    places.setdefault(tuple(keys[start:end]), []).append((document, start, end))
    gone = {(d, s) for found in places.values() for d, start, end in found[1:] for s in range(start, end)}
    kept = {d: b"".join(x for i, x in enumerate(s) if (d, i) not in gone).decode() for d, s in cut.items()}
    return sorted((i, kept[(i is not None, i, t)]) for i, t in rows)


@pytest.mark.parametrize("partitions", ["1", "8", "41"])
@pytest.mark.parametrize("bounds", [(2, 20), (3, 1)])
def test_matches_brute_force(spark, partitions, bounds):
    # Texts that share an id are ordered by a hash, so one of them is left out here.
    rows = [r for r in corpus() if r[1] != "another text under the same id"]
    rows += [(500 + i, "A passage that many documents share. It goes on for a while, word after word. Own %d." % i) for i in range(70)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = drop_repeated_passages(frame(spark, rows), least=bounds[0], min_words=bounds[1]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r["row"]["doc_id"], r["kept_text"]) for r in found) == brute_force(rows, *bounds)
    for r in found:
        text = (r["row"]["text"] or "").encode()
        assert r["removed_bytes"] == len(text) - len(r["kept_text"].encode())
        assert (r["removed_spans"] > 0) == (r["removed_bytes"] > 0)


def test_the_last_sentences_of_a_passage_go_too(spark):
    passage = "The first sentence has quite a few words in it. The second one also has as many words as that. Then a short end. "
    found = drop_repeated_passages(frame(spark, [(1, passage + "One is here."), (2, passage + "Two is there.")]), min_words=15)
    assert {r["row"]["doc_id"]: r["kept_text"] for r in found.collect()} == {1: passage + "One is here.", 2: "Two is there."}


def test_single_sentences_and_scripts_without_blanks(spark):
    # Made-up sentences: random words, and random letters of a script.
    rng = random.Random(4)
    long = " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60))
    chinese, thai = ("".join(chr(rng.randrange(a, b)) for _ in range(150)) for a, b in ((0x4E00, 0x9000), (0xE01, 0xE2E)))
    sentences = "。".join(chinese[i : i + 12] for i in range(0, 150, 12)) + "。"
    for number, passage in enumerate((long + ". ", chinese, thai, sentences)):
        rows = [(1, "Own start. " + passage), (2, "Another start. " + passage)]
        kept = {r["row"]["doc_id"]: r["kept_text"] for r in drop_repeated_passages(frame(spark, rows)).collect()}
        assert kept == {1: rows[0][1], 2: "Another start. "}, number
    # Inside another sentence only the words next to its edges may stay.
    rows = [(1, long + "."), (2, f"some words before {long} and some after it.")]
    kept = {r["row"]["doc_id"]: r["kept_text"] for r in drop_repeated_passages(frame(spark, rows)).collect()}
    assert kept[1] == rows[0][1] and len(kept[2].split()) < 35


def test_null_ids_and_empty_tables(spark):
    text = "One sentence of several words for the test. Another sentence of several words, and then some more. End."
    rows = [(None, text), (1, text), (2, None), (2, "x")]
    found = {r["row"]["doc_id"]: r["removed_bytes"] for r in drop_repeated_passages(frame(spark, rows), min_words=10).collect()}
    assert found[None] == 0 and found[1] > 50 and found[2] == 0
    assert drop_repeated_passages(frame(spark, [])).count() == 0


def test_sentences_join_to_the_text():
    for text in (b"", b"\n\n a. b!c?? d", b"...", "é. ü\n漢字。か！ ก ข؟ हिन्दी। 🙂".encode(), b"word " * 50, " ".join(map(str, range(90))).encode()):
        assert b"".join(sentences_of(text)) == text
