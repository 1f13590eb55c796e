import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from halfstar.functions.text import release_year
from halfstar.plans import feeds, modeling, profiling, reviewing
from halfstar.plans.study import study_for
from tests.compare import assert_same_rows, duckdb_frame


def test_unused_ratings_complete_the_log(spark, data_dir):
    found = reviewing.unused_ratings(spark, data_dir)
    assert_same_rows(found, duckdb_frame(data_dir, reviewing.UNUSED_RATINGS_SQL))
    st, columns = study_for(spark, data_dir), ["user_id", "item_id", "rating", "ts"]
    parts = [found, st.holdout(), st.train(), st.validation()]
    rows = Counter(tuple(r) for part in parts for r in part.select(columns).collect())
    assert rows == Counter(tuple(r) for r in st.ratings.select(columns).collect())


def test_error_profile_counts_row_by_row(spark, data_dir):
    st = study_for(spark, data_dir)
    genres = {r["item_id"]: r["genres"] for r in st.titles.collect()}
    years = {r["item_id"]: r["release_year"] for r in st.item_release_years().collect()}
    known = [Counter(r[0] for r in st.dated().select(k).collect()) for k in ("item_id", "user_id")]
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for r in modeling.holdout_predictions(spark, data_dir).collect():
        if r["prediction"] is None:
            continue
        own = genres.get(r["item_id"])
        year = years[r["item_id"]]
        of = {("genre", g) for g in (own.split("|") if own is not None else [None])}
        of |= {("release_year", None if year is None else str(year)), ("year_rated", str(datetime.fromtimestamp(r["ts"], timezone.utc).year))}
        of |= {
            (name, str(10 ** (len(str(counts[r[key]])) - 1)))
            for name, counts, key in (("item_ratings", known[0], "item_id"), ("user_ratings", known[1], "user_id"))
        }
        for value in of:
            s, e = sums[value], r["rating"] - r["prediction"]
            s[0], s[1], s[2] = s[0] + 1, s[1] + e, s[2] + e * e
    found = {(r["breakdown"], r["value"]): r for r in reviewing.holdout_error_profile(spark, data_dir).collect()}
    for (name, value), (n, error, square) in sums.items():
        r = found[name, value]
        assert r["n"] == n and r["mean_error"] == pytest.approx(error / n, abs=1e-9)
        assert r["rmse"] == pytest.approx(math.sqrt(square / n), abs=1e-9)
    assert found.keys() == sums.keys()
    totals = Counter()
    for (name, _), r in found.items():
        totals[name] += r["n"]
    assert len({n for name, n in totals.items() if name != "genre"}) == 1 and len(totals) == 5


def test_top_genres_wide_is_the_ranking_in_one_row(spark, data_dir):
    ranked = profiling.top_genres(spark, data_dir).orderBy("n", ascending=False).collect()
    wide = profiling.top_genres_wide(spark, data_dir).collect()
    assert [r.asDict() for r in wide] == [{r["genre"]: r["n"] for r in ranked}]
    assert sorted(wide[0], reverse=True) == list(wide[0])


def test_order_accuracy_pair_by_pair(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(6), rng.randrange(1, 11) / 2, rng.choice([None, 3 + rng.randrange(9) * 4e-7, rng.random()])) for _ in range(300)]
    rows += [(8, 3.0, 1.0), (8, 3.0, 2.0), (9, 1.0, 1.0)]
    expected = {}
    for user in {u for u, _, _ in rows}:
        own = [(r, round(p, 6)) for u, r, p in rows if u == user and p is not None]
        pairs = [(a, b) for a, b in itertools.permutations(own, 2) if a[0] < b[0]]
        right, tied = sum(a[1] < b[1] for a, b in pairs), sum(a[1] == b[1] for a, b in pairs)
        if pairs:
            expected[user] = (len(pairs), right, tied, pytest.approx((right + tied / 2) / len(pairs)))
    found = reviewing.order_accuracy(spark.createDataFrame(rows, "user_id long, rating double, prediction double"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected and len(expected) == 6


def test_order_accuracy_looks_at_each_place_once(spark):
    """Running counts over whole rows suffice; frames by value would search every user's rows again."""
    rows = spark.range(9).selectExpr("id % 2 AS user_id", "1.0 + id % 3 AS rating", "id / 7 AS prediction")
    plan = reviewing.order_accuracy(rows)._jdf.queryExecution().executedPlan().toString()
    assert "RowFrame" in plan and "RangeFrame" not in plan


def test_ranking_beats_chance(spark, data_dir):
    users = reviewing.ranking_accuracy(spark, data_dir).collect()
    assert sum(r["n_right"] + r["n_tied"] / 2 for r in users) > 0.5 * sum(r["n_pairs"] for r in users)


def test_drift_scores_each_new_rating_once(spark, data_dir):
    """Every delivered line is looked up by itself in the fitted effects."""
    st = study_for(spark, data_dir)
    model = modeling.fit(st, "dated", st.dated(), [modeling.tuned_lambda(st)[0]])
    effects = {e.name: {r[e.key]: r["b_0"] for r in e.table.collect()} for e in model.effects}
    titles = {r["item_id"]: r for r in st.titles.withColumn("year", release_year("title")).collect()}
    known = {tuple(r) for r in st.ratings.select("user_id", "item_id", "rating", "ts").collect()}
    first = {}
    seconds = F.unix_seconds("received_at").alias("received")
    for r in feeds.ingest_rating_feed(spark, data_dir).select("user_id", "item_id", "rating", "ts", seconds).collect():
        key = tuple(r)[:4]
        if key not in known:
            first[key] = min(first.get(key, r["received"]), r["received"])
    expected = defaultdict(list)
    for (user, item, rating, _), received in first.items():
        t = titles.get(item)
        of = {"item": item, "user": user, "genres": t and t["genres"], "year": t and t["year"]}
        error = rating - model.mu - sum(effects[name].get(key, 0.0) for name, key in of.items())
        new = user not in effects["user"] or item not in effects["item"]
        expected[datetime.fromtimestamp(received, timezone.utc).date()].append((error, new))
    found = {r["day"]: r for r in reviewing.rating_model_drift(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    for day, rows in expected.items():
        r, errors = found[day], [e for e, _ in rows]
        assert (r["n_scored"], r["n_new"]) == (len(rows), sum(new for _, new in rows))
        assert r["mean_error"] == pytest.approx(sum(errors) / len(errors), abs=1e-9)
        assert r["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)), abs=1e-9)


def test_drift_reads_the_rating_log_once(spark, data_dir):
    assert not [f for f in reviewing.rating_model_drift(spark, data_dir).inputFiles() if "ratings.parquet" in f]
