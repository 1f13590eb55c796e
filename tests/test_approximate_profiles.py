"""Approximate profiles stay within their error of the exact values."""

from collections import defaultdict

from halfstar.operators import profile
from halfstar.plans import profiling
from halfstar.plans.study import study_for


def close(found, exact):
    return abs(found - exact) <= 0.05 * exact


def test_summary(spark, data_dir):
    found = profiling.approx_dataset_summary(spark, data_dir).first().asDict()
    exact = profiling.dataset_summary(spark, data_dir).first().asDict()
    assert found.keys() == exact.keys() and found["n_ratings"] == exact["n_ratings"]
    assert all(close(found[k], exact[k]) for k in exact)


def test_user_activity_quantiles(spark, data_dir):
    counts = [r["n"] for r in profiling.ratings_per_user(spark, data_dir).collect()]
    found = {r["q"]: r["value"] for r in profiling.approx_user_activity_quantiles(spark, data_dir).collect()}
    assert sorted(found) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for q, value in found.items():
        below, upto = sum(n < value for n in counts), sum(n <= value for n in counts)
        assert value in counts and below - 0.01 * len(counts) <= q * len(counts) <= upto + 0.01 * len(counts)


def test_raters_per_genre(spark, data_dir):
    users, rows = defaultdict(set), defaultdict(int)
    for r in study_for(spark, data_dir).dev().where("genres IS NOT NULL").select("user_id", "genres").collect():
        for genre in r["genres"].split("|"):
            users[genre].add(r["user_id"])
            rows[genre] += 1
    found = {r["genre"]: r for r in profiling.approx_distinct_raters_per_genre(spark, data_dir).collect()}
    assert {g: r["n_ratings"] for g, r in found.items()} == rows
    assert all(close(found[g]["n_users"], len(u)) for g, u in users.items())


def test_raters_per_genre_hold_no_count_per_user(spark):
    rows = spark.range(3_000).selectExpr("id % 1000 AS user_id", "IF(id % 3 = 0, 'A|B', 'B') AS genres")
    found = profile.approx_distinct_raters_per_genre(rows)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [line.split("[")[1].split("#")[0] for line in plan.splitlines() if "Aggregate" in line] == ["genre"]
    counts = {r["genre"]: r for r in found.collect()}
    assert {g: r["n_ratings"] for g, r in counts.items()} == {"A": 1_000, "B": 3_000}
    assert all(close(r["n_users"], 1_000) for r in counts.values())
