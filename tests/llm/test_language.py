import random

import numpy as np
import pytest

from halfstar.llm.language import clustered, fit_languages, gram_counts, identify_languages

#: Common words of three languages, joined at random into texts made up for the test.
VOCABULARY = {
    "en": "the of and to in is that it was for on are with they this have from one had word but not what".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an über".split(),
    "fi": "ja on ei että se hän oli mutta kun niin myös joka ovat sen tai kuin mitä vain sitten jälkeen".split(),
}


def texts(count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        language = rng.choice(list(VOCABULARY))
        rows.append((i, " ".join(rng.choices(VOCABULARY[language], k=rng.randint(3, 60))), language))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    odd = [(-1, None, "en"), (-2, "no label", None), (-3, "***", "de"), (-4, "", "fi")]
    return fit_languages(spark.createDataFrame(texts(600, 1) + odd, "id long, text string, lang string"), sample_rows=100)


def test_held_out_accuracy(spark, model):
    assert set(model.languages) == set(VOCABULARY)
    rows = spark.createDataFrame(texts(400, 2), "id long, text string, language string")
    found = identify_languages(rows, model).collect()
    assert len(found) == 400
    assert np.mean([r["language"] == r["row"]["language"] for r in found]) > 0.97
    assert np.mean([r["rejected"] for r in found]) < 0.02
    assert all(0 <= r["score"] <= 1 for r in found)


def test_copies_hide_no_language(spark):
    """Nearly all Finnish rows repeat one text without common words; the eight others teach the language."""
    rows = [r for r in texts(300, 3) if r[2] != "fi"]
    rows += [(1000 + i, "aaa bbb", "fi") for i in range(20_000)]
    rows += [(i, " ".join(random.Random(i).choices(VOCABULARY["fi"], k=40)), "fi") for i in range(30_000, 30_008)]
    model = fit_languages(spark.createDataFrame(rows, "id long, text string, lang string"), sample_rows=100)
    finnish = [r for r in texts(300, 4) if r[2] == "fi" and len(r[1].split()) > 20]
    found = identify_languages(spark.createDataFrame(finnish, "id long, text string, lang string"), model).collect()
    assert len(found) > 30 and all(r["language"] == "fi" and not r["rejected"] for r in found)


def test_predictions_are_the_nearest_centroids(spark, model):
    """Centroid by centroid and gram by gram, in double precision."""
    rows = texts(60, 5)
    counts = gram_counts([text for _, text, _ in rows])[0].astype(float)
    found = identify_languages(spark.createDataFrame(rows, "id long, text string, lang string"), model).collect()
    for r in found:
        vector = [np.sqrt(c) * w for c, w in zip(counts[r["row"]["id"]], model.idf)]
        length = sum(x * x for x in vector) ** 0.5
        cosines = [sum(x * y for x, y in zip(vector, c) if x) / length for c in model.centroids]
        best = max(range(len(cosines)), key=cosines.__getitem__)
        assert r["language"] == model.languages[best] and abs(r["score"] - cosines[best]) < 1e-5


def test_odd_texts(spark, model):
    rows = [(None,), ("",), ("123 *** \n",), ("漢字かな交じり文の例です",), ("der und die " * 200_000,), ("a",)]
    found = identify_languages(spark.createDataFrame(rows, "text string").coalesce(1), model).collect()
    assert [r["language"] for r in found[:3]] == ["und"] * 3
    assert [r["rejected"] for r in found[:5]] == [True, True, True, True, False]
    assert found[4]["language"] == "de"
    assert all(r["language"] in VOCABULARY for r in found[3:])


def test_grams_do_not_depend_on_neighbours():
    alone = np.concatenate([gram_counts([t])[0] for t in ("Über uns", None, "a b")])
    assert (gram_counts(["Über uns", None, "a b"])[0] == alone).all()


def test_clusters_find_separate_groups():
    rng = np.random.default_rng(0)
    vectors = np.repeat(np.eye(3), 20, axis=0) + rng.normal(0, 0.02, (60, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(clustered(vectors, 3).round().argmax(axis=1).tolist()) == [0, 1, 2]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    nothing = fit_languages(empty)
    assert identify_languages(empty, nothing).count() == 0
    some = spark.createDataFrame([("text", "en")], "text string, lang string")
    assert identify_languages(some, nothing).first()["language"] == "und"
