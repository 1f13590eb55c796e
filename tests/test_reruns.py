"""Repeated studies: changed input, merged deliveries, and the year-by-year test."""

import random

import pytest
from pyspark.sql import functions as F
from halfstar.plans import feeds


@pytest.fixture(scope="module")
def growing_dir(spark, data_dir, tmp_path_factory):
    """A small copy of the tables that a test may add files to."""
    folder = str(tmp_path_factory.mktemp("growing"))
    for name in ("ratings", "titles", "rating_feed", "title_feed"):
        rows = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if name == "ratings":
            rows = rows.where("user_id % 16 = 0")
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _backtest(rows, lam):
    """Fit and score each year on its own, row by row."""
    years, found = sorted({r[0] for r in rows}), {}
    for year in years[1:]:
        earlier, own = [r for r in rows if r[0] < year], [r for r in rows if r[0] == year]
        mu = sum(r[1] for r in earlier) / len(earlier)
        residuals, errors, new = [r[1] - mu for r in earlier], [r[1] - mu for r in own], [False] * len(own)
        for key in (2, 3, 4, 5):
            groups = {}
            for r, e in zip(earlier, residuals):
                groups.setdefault(r[key], []).append(e)
            effect = {k: sum(v) / (len(v) + lam) for k, v in groups.items()}
            residuals = [e - effect[r[key]] for r, e in zip(earlier, residuals)]
            errors = [e - effect.get(r[key], 0) for r, e in zip(own, errors)]
            new = [n or (key < 4 and r[key] not in effect) for r, n in zip(own, new)]
        found[year] = (len(earlier), len(own), sum(new), (sum(e * e for e in errors) / len(own)) ** 0.5)
    return found


def test_rating_files_are_loaded_by_path(spark, tmp_path):
    # Made-up delivered lines, some of them malformed.
    (tmp_path / "ratings").write_text("1::10::4.0::100\n1::10::4.0::100\n2::99::NA::5\n\n")
    (tmp_path / "titles").write_text('10::"A": B (2001)::Drama\n11::C::\n')
    rows = feeds.load_rating_files(spark, str(tmp_path / "ratings"), str(tmp_path / "titles"))
    found = sorted(map(tuple, rows.collect()), key=str)
    known = (1, 10, 4.0, 100, '"A": B (2001)', "Drama")
    assert found == [known, known, (2, 99, None, 5, None, None), (None,) * 6]


def test_changes_applied_to_the_catalogue_give_the_merged_one(spark, data_dir):
    changes = feeds.catalogue_changes(spark, data_dir).persist()
    titles = spark.read.parquet(f"{data_dir}/titles.parquet")
    applied = titles.join(changes, "item_id", "left_anti").unionByName(
        changes.select("item_id", F.col("new_title").alias("title"), F.col("new_genres").alias("genres"))
    )
    merged = feeds.upsert_title_feed(spark, data_dir)
    assert applied.exceptAll(merged).isEmpty() and merged.exceptAll(applied).isEmpty()
