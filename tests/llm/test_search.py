import math
import re
from collections import Counter, defaultdict

from halfstar.llm.search import search_documents
from tests.llm.rows import corpus, frame


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute_force(rows, items, count):
    """All documents scored for every item, straight from the definition."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    lengths = [sum(c.values()) for _, c in counted]
    documents, words = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(t for _, c in counted for t in c)
    own = defaultdict(set)
    for item, text in items:
        own[item] |= set(terms(text))
    found = {}
    for item, item_terms in own.items():
        scores = []
        for (doc_id, c), length in zip(counted, lengths):
            score = 0
            for t in item_terms & set(c):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                damping = 100 - 50 + 50 * length * documents // words
                score += weight * (1000000000 * c[t] // (1000 * c[t] + 20 * damping))
            if score > 0:
                scores.append((-score, doc_id))
        found.update({(item, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)})
    return found


def check(spark, rows, items, count, **options):
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = search_documents(frame(spark, rows), queries, count, **options).collect()
    expected = brute_force(rows, items, count)
    assert {(r["query"], r["rank"]): (r["document"], r["score"]) for r in found} == expected
    assert len(found) == len(expected)
    return expected


def test_matches_brute_force(spark):
    rows = corpus(200)
    items = [(n, rows[7 * n][1]) for n in range(12)] + [(20, "Oak, oak ELM"), (21, None), (22, ""), (23, "unheard"), (0, "yew"), (20, "Oak, oak ELM")]
    assert check(spark, rows, items, 5)
    check(spark, rows, items, 50, block_terms=20)
    check(spark, rows, items, 1000)


def test_rare_terms_decide_among_many_documents(spark):
    rows = [(n, "oak " * (n % 5) + "elm fir " + ("hazel" if n % 97 == 0 else "ash") * (n % 3)) for n in range(1500)]
    check(spark, rows, [(1, "hazel oak elm"), (2, "elm"), (3, "hazelhazel ash fir")], 10)


def test_empty_tables(spark):
    assert not check(spark, corpus(5), [], 5)
    assert not check(spark, [], [(1, "oak")], 5)
    assert not check(spark, [(1, None), (2, "...")], [(1, "oak")], 5)
