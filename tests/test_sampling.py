"""The exact stratified draw against a brute-force window, on small built tables."""

import math
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from halfstar.operators import sampling
from halfstar.operators.sampling import (
    draw_order,
    file_positions,
    quantile_breaks,
    quantile_strata,
    strata_table,
    stratified_draw,
    stratum_of,
)

SCHEMA = "user_id long, item_id long, rating double, ts long"


def _brute_force(df, p, salt):
    breaks, _ = quantile_breaks(df, "rating")
    keyed = df.withColumns({"_s": stratum_of("rating", breaks), "_h": draw_order(salt)})
    w = Window.partitionBy("_s").orderBy("_h")
    return (
        keyed.withColumn("rn", F.row_number().over(w))
        .withColumn("ns", F.count("*").over(Window.partitionBy("_s")))
        .withColumn("drawn", F.col("rn") <= F.ceil(F.lit(p) * F.col("ns")))
        .drop("_s", "_h", "rn", "ns")
    )


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def _rows(n, copies=0, seed=7):
    out = []
    x = seed
    for i in range(n):
        x = (x * 1103515245 + 12345) % (2**31)
        out.append((x % 97, x % 31, 0.5 * (1 + x % 10), 1_000_000 + i))
    out += [(1, 1, 4.0, 5)] * copies
    return out


def test_draw_with_copies_at_the_cut_of_several_strata(spark):
    rows = _rows(300) + [(1, 1, 4.0, 5)] * 400 + [(2, 2, 1.0, 6)] * 300 + [(3, 3, 5.0, 7)] * 250
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for p in (0.1, 0.35):
        ours = stratified_draw(df, "rating", p, "t")
        assert _multiset(ours) == _multiset(_brute_force(df, p, "t"))


@pytest.mark.parametrize("n,copies,p", [(11, 0, 0.1), (500, 0, 0.1), (400, 300, 0.2), (50, 950, 0.1), (1, 0, 0.5)])
def test_draw_equals_brute_force(spark, n, copies, p):
    df = spark.createDataFrame(_rows(n, copies), SCHEMA).repartition(5)
    ours = stratified_draw(df, "rating", p, "t")
    ref = _brute_force(df, p, "t")
    assert _multiset(ours) == _multiset(ref)


def test_quota_of_small_stratum(spark):
    rows = [(i, i, 3.0, i) for i in range(11)]
    drawn = stratified_draw(spark.createDataFrame(rows, SCHEMA), "rating", 0.1, "t")
    assert drawn.where("drawn").count() == math.ceil(0.1 * 11) == 2


def test_draw_does_not_depend_on_partitioning(spark):
    base = spark.createDataFrame(_rows(2000, 200), SCHEMA)
    a = stratified_draw(base.repartition(1), "rating", 0.1, "t")
    b = stratified_draw(base.repartition(7), "rating", 0.1, "t")
    assert _multiset(a) == _multiset(b)


def test_strata_include_empty_and_single(spark):
    two = spark.createDataFrame([(1, 1, 0.0, 1), (2, 2, 10.0, 2)], SCHEMA)
    rows = strata_table(two, "rating", quantile_breaks(two, "rating")[0]).orderBy("stratum").collect()
    assert [(r["low"], r["high"], r["n"]) for r in rows] == [(0.0, 2.5, 1), (2.5, 5.0, 0), (5.0, 7.5, 0), (7.5, 10.0, 1)]
    same = spark.createDataFrame([(1, 1, 3.0, 1), (2, 2, 3.0, 2)], SCHEMA)
    rows = strata_table(same, "rating", quantile_breaks(same, "rating")[0]).collect()
    assert [(r["stratum"], r["low"], r["high"], r["n"]) for r in rows] == [(1, 3.0, 3.0, 2)]


def test_draw_over_parquet_files_orders_copies_by_file_position(spark):
    rows = _rows(600) + [(1, 1, 4.0, 5)] * 500 + [(2, 2, 1.0, 6)] * 200
    folder = tempfile.mkdtemp(prefix="halfstar-draw-") + "/rows"
    spark.createDataFrame(rows, SCHEMA).repartition(40).write.parquet(folder)
    df = spark.read.parquet(folder).where("rating IS NOT NULL")
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert file_positions(df) is not None
    for p in (0.1, 0.3):
        drawn = stratified_draw(df, "rating", p, "t")
        assert drawn.columns == df.columns + ["drawn"]
        assert _multiset(drawn) == _multiset(_brute_force(df, p, "t"))
        assert _multiset(drawn) == _multiset(stratified_draw(df.repartition(3), "rating", p, "t"))


def test_file_positions_need_a_file_scan(spark):
    assert file_positions(spark.createDataFrame(_rows(5), SCHEMA)) is None


def test_draw_over_parquet_files_with_many_blocks_per_file(spark, monkeypatch):
    # Blocks of 8 rows, so copies at the cut span several blocks of a file.
    monkeypatch.setattr(sampling, "_BLOCK_BITS", 3)
    rows = _rows(300) + [(1, 1, 4.0, 5)] * 400 + [(2, 2, 1.0, 6)] * 150
    folder = tempfile.mkdtemp(prefix="halfstar-blocks-") + "/rows"
    spark.createDataFrame(rows, SCHEMA).repartition(16).write.parquet(folder)
    df = spark.read.parquet(folder)
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert file_positions(df).select("_rg").distinct().count() > 16
    for p in (0.1, 0.3):
        assert _multiset(stratified_draw(df, "rating", p, "t")) == _multiset(_brute_force(df, p, "t"))


@pytest.mark.parametrize("values", [[0.5, 1.0, 1.0, 3.0, 4.5, 5.0, None] * 7, [3.0, 3.0], [2.0], [None]])
def test_strata_from_one_scan_equal_strata_from_breaks(spark, values):
    df = spark.createDataFrame([(i, i, v, i) for i, v in enumerate(values)], SCHEMA)
    breaks, _ = quantile_breaks(df.where("rating IS NOT NULL"), "rating")
    want = sorted(tuple(r) for r in strata_table(df.where("rating IS NOT NULL"), "rating", breaks).collect())
    assert sorted(tuple(r) for r in quantile_strata(df, "rating").collect()) == want


def test_a_draw_counts_its_input_once(spark, monkeypatch):
    """The cut comes from the one table of counts, unless copies of a row push it away from the drawn share."""
    drawn_from = []
    plain = sampling._first_rows_predicate

    def noted(keyed, counts, *rest):
        drawn_from.append((keyed, counts))
        return plain(spark.createDataFrame([], keyed.schema), counts, *rest)

    monkeypatch.setattr(sampling, "_first_rows_predicate", noted)
    df = spark.createDataFrame(_rows(5000), SCHEMA).repartition(5)
    assert _multiset(stratified_draw(df, "rating", 0.1, "t")) == _multiset(_brute_force(df, 0.1, "t"))
    assert len(drawn_from) == 1
