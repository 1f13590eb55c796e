"""The additive model on a hand-checkable fixture with exact rational values."""

import math
from fractions import Fraction as Q

import pytest
from pyspark.sql import functions as F

from halfstar.operators.model import fit_additive, nested_predictions, nested_scores, predict, rmse_columns, score_sums

ITEMS = {1: ("Action|Comedy", 1995), 2: ("Drama", 1995), 3: ("Action|Comedy", 2001), 4: ("Drama", 2001)}
TRAIN = [(1, 1, 5.0), (1, 2, 4.0), (1, 3, 3.5), (2, 1, 4.0), (2, 4, 2.5), (3, 2, 3.0), (3, 3, 1.0), (3, 4, 1.0)]
VALID = [(1, 4, 3.0), (2, 2, 3.5), (2, 3, 2.0), (3, 1, 4.0)]

EXPECTED = {
    0: {
        "item": {1: Q(3, 2), 2: Q(1, 2), 3: Q(-3, 4), 4: Q(-5, 4)},
        "user": {1: Q(3, 4), 2: Q(1, 8), 3: Q(-5, 6)},
        "genres": {"Action|Comedy": Q(-19, 96), "Drama": Q(19, 96)},
        "year": {1995: Q(-19, 96), 2001: Q(19, 96)},
        "rmse": [0.75, 0.684653, 0.359639, 0.356761, 0.417967],
    },
    2: {
        "item": {1: Q(3, 4), 2: Q(1, 4), 3: Q(-3, 8), 4: Q(-5, 8)},
        "user": {1: Q(23, 40), 2: Q(3, 32), 3: Q(-13, 20)},
        "genres": {"Action|Comedy": Q(5, 192), "Drama": Q(-19, 960)},
        "year": {1995: Q(223, 960), 2001: Q(-221, 960)},
        "rmse": [0.75, 0.475986, 0.581703, 0.581889, 0.438662],
    },
}


def _rows(spark, data):
    return spark.createDataFrame(
        [(u, i, r, ITEMS[i][0], ITEMS[i][1]) for u, i, r in data],
        "user_id long, item_id long, rating double, genres string, release_year long",
    )


@pytest.fixture(scope="module")
def models(spark):
    return fit_additive(_rows(spark, TRAIN), [0.0, 2.0])


def test_mu(models):
    assert models.mu == 3.0


@pytest.mark.parametrize("j,lam", [(0, 0), (1, 2)])
def test_effects(models, j, lam):
    for e in models.effects:
        got = {r[e.key]: r[f"b_{j}"] for r in e.table.collect()}
        want = EXPECTED[lam][e.name]
        assert set(got) == set(want)
        for k, v in want.items():
            assert got[k] == pytest.approx(float(v), abs=1e-12), (e.name, k)


@pytest.mark.parametrize("j,lam", [(0, 0), (1, 2)])
def test_nested_validation_rmse(spark, models, j, lam):
    valid = _rows(spark, VALID)
    out = valid
    preds = [F.lit(models.mu)]
    for e in models.effects:
        out = out.join(e.table.select(e.key, F.col(f"b_{j}").alias(f"_{e.name}")), e.key, "left")
        preds.append(preds[-1] + F.col(f"_{e.name}"))
    aggs = []
    for k, p in enumerate(preds):
        out = out.withColumn(f"p{k}", p)
        aggs.extend(rmse_columns(f"p{k}", suffix=f"_{k}"))
    row = out.agg(*aggs).first()
    got = [row[f"rmse_{k}"] for k in range(5)]
    assert got == pytest.approx(EXPECTED[lam]["rmse"], abs=1e-6)


def test_nested_predictions_match_manual(spark, models):
    lam0 = fit_additive(_rows(spark, TRAIN), [0.0])
    scored = nested_predictions(_rows(spark, VALID), lam0)
    r = scored.where("user_id = 1 AND item_id = 4").first()
    assert r["prediction_0"] == 3.0
    assert r["prediction_2"] == pytest.approx(3 - 5 / 4 + 3 / 4)


def test_unseen_user_gives_null_prediction_and_null_keys_match(spark, models):
    rows = spark.createDataFrame(
        [(9, 1, 4.0, "Action|Comedy", 1995)],
        "user_id long, item_id long, rating double, genres string, release_year long",
    )
    assert predict(rows, models).first()["prediction_0"] is None
    train = spark.createDataFrame(
        [(1, 1, 4.0, None, None), (2, 1, 2.0, None, None)],
        "user_id long, item_id long, rating double, genres string, release_year long",
    )
    m = fit_additive(train, [0.0])
    p = predict(train, m).collect()
    assert all(r["prediction_0"] is not None for r in p)


def test_predictions_are_not_clipped(spark):
    # mu = 3.75, b_item(2) = 1.25, b_user(1) = 0.25, genre and year effects 0.
    schema = "user_id long, item_id long, rating double, genres string, release_year long"
    train = spark.createDataFrame(
        [(1, 1, 5.0, "A", 1), (1, 2, 5.0, "A", 1), (2, 1, 4.0, "A", 1), (2, 3, 1.0, "A", 1)], schema
    )
    m = fit_additive(train, [0.0])
    rows = spark.createDataFrame([(1, 2, 5.0, "A", 1)], schema)
    assert predict(rows, m).first()["prediction_0"] == pytest.approx(5.25, abs=1e-12)


def test_scores_from_user_sums_equal_row_by_row_scores(spark, models):
    # Validation rows plus an unseen user, an unseen item, a NULL genre and a repeated row.
    extra = [(9, 1, 4.0, "Action|Comedy", 1995), (1, 7, 2.0, "Drama", 2001), (2, 1, 3.0, None, 1995)]
    schema = "user_id long, item_id long, rating double, genres string, release_year long"
    rows = _rows(spark, VALID + VALID[:1]).unionByName(spark.createDataFrame(extra, schema))
    wide = score_sums(rows, models).first()
    scored = predict(rows, models).collect()
    for j in range(2):
        preds = [(r["rating"], r[f"prediction_{j}"]) for r in scored]
        hits = [(y, p) for y, p in preds if p is not None]
        want = math.sqrt(sum((y - p) ** 2 for y, p in hits) / len(hits))
        assert wide[f"rmse_{j}"] == pytest.approx(want, abs=1e-12)
        assert wide[f"n_scored_{j}"] == len(hits)
        assert wide[f"n_missing_{j}"] == len(preds) - len(hits)


def test_nested_scores_equal_row_by_row_scores(spark):
    # Validation rows plus an unseen user, an unseen item and an unseen genre string.
    lam0 = fit_additive(_rows(spark, TRAIN), [0.0])
    extra = [(9, 1, 4.0, "Action|Comedy", 1995), (1, 7, 2.0, "Drama", 2001), (2, 1, 3.0, "Horror", 1995)]
    schema = "user_id long, item_id long, rating double, genres string, release_year long"
    rows = _rows(spark, VALID).unionByName(spark.createDataFrame(extra, schema))
    wide = nested_scores(rows, lam0).first()
    scored = nested_predictions(rows, lam0).collect()
    for k in range(5):
        preds = [(r["rating"], r[f"prediction_{k}"]) for r in scored]
        hits = [(y, p) for y, p in preds if p is not None]
        want = math.sqrt(sum((y - p) ** 2 for y, p in hits) / len(hits))
        assert wide[f"rmse_{k}"] == pytest.approx(want, abs=1e-12), k
        assert (wide[f"n_scored_{k}"], wide[f"n_missing_{k}"]) == (len(hits), len(preds) - len(hits)), k


def test_effects_when_no_table_may_be_broadcast(spark):
    # With broadcasts off, ratings are folded into (user, genres, year) cells before the user join.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        m = fit_additive(_rows(spark, TRAIN), [0.0, 2.0])
        tables = {e.name: {r[e.key]: (r["b_0"], r["b_1"]) for r in e.table.collect()} for e in m.effects}
        wide = score_sums(_rows(spark, VALID), m).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    for j, lam in enumerate((0, 2)):
        for name, want in EXPECTED[lam].items():
            if name == "rmse":
                assert wide[f"rmse_{j}"] == pytest.approx(want[-1], abs=1e-6)
                continue
            assert set(tables[name]) == set(want)
            for k, v in want.items():
                assert tables[name][k][j] == pytest.approx(float(v), abs=1e-12), (name, k)
