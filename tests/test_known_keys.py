"""Known-key checks of the holdout split against plain distinct values."""

from pyspark.sql import functions as F

from halfstar.operators.splits import keep_known_keys, known_ids

SCHEMA = "user_id long, item_id long"


def test_known_ids_equal_distinct_values_per_key(spark):
    known = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (None, 12), (3, None), (3, None)], SCHEMA)
    tables = known_ids(known, ["user_id", "item_id"])
    for k in ("user_id", "item_id"):
        ids, n = tables[k]
        want = sorted((r[0] for r in known.select(k).distinct().collect()), key=lambda v: (v is None, v))
        got = sorted((r[0] for r in ids.collect()), key=lambda v: (v is None, v))
        assert got == want and n == len(want)
    single, n = known_ids(known, ["item_id"])["item_id"]
    assert n == 4 and single.count() == 4


def test_keys_are_checked_one_by_one(spark):
    known = spark.createDataFrame([(1, 10), (2, 20)], SCHEMA)
    rows = spark.createDataFrame([(1, 20), (1, 30), (3, 10), (None, 10)], SCHEMA)
    got = {
        (r["user_id"], r["item_id"]): (r["known_user_id"], r["known_item_id"])
        for r in keep_known_keys(rows, known, ["user_id", "item_id"]).collect()
    }
    assert got == {
        (1, 20): (True, True),
        (1, 30): (True, False),
        (3, 10): (False, True),
        (None, 10): (False, True),
    }


def test_known_rows_may_be_picked_by_a_condition(spark):
    rows = spark.createDataFrame(
        [(1, 10, True), (1, 20, False), (2, 10, False), (3, 30, False), (None, 10, False)], f"{SCHEMA}, known boolean"
    )
    got = keep_known_keys(rows, F.col("known"), ["user_id", "item_id"]).drop("known")
    plain = keep_known_keys(rows.drop("known"), rows.where("known"), ["user_id", "item_id"])
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.select(got.columns).collect()))
    few = known_ids(rows, ["user_id"], lacking=F.col("known"))["user_id"][0]
    assert {r[0] for r in few.collect()} == {2, 3, None}
