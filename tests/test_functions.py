from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from halfstar.functions import (
    lenient_double,
    lenient_long,
    release_year,
    round_to_half,
    strip_release_year,
    utc_year,
)
from halfstar.sources.lines import parse_rating_lines, parse_title_lines


def test_lenient_casts(spark):
    df = spark.createDataFrame([("3.7",), ("x",), ("",), (" 12 \r",), ("-3.7",), ("123.0",), (None,)], "t string")
    got = [r[0] for r in df.select(lenient_long("t")).collect()]
    assert got == [3, None, None, 12, -3, 123, None]
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    assert got == [3.7, None, None, 12.0, -3.7, 123.0, None]
    literals = spark.createDataFrame([("4d",), ("4.0f",), ("0x1p2",), ("NaN",), ("1e2",), (".5",), ("+4.",)], "t string")
    assert [r[0] for r in literals.select(lenient_double("t")).collect()] == [None, None, None, None, 100.0, 0.5, 4.0]
    assert [r[0] for r in literals.select(lenient_long("t")).collect()] == [None, None, None, None, 100, 0, 4]
    bad = spark.createDataFrame([("NA",), ("4,5",), ("9223372036854775807",)], "t string")
    assert [r[0] for r in bad.select(lenient_double("t")).collect()][:2] == [None, None]
    assert bad.select(lenient_long("t")).collect()[2][0] == 9223372036854775807


@pytest.mark.parametrize(
    "title,year,short",
    [
        ("A (B) (1995)", 1995, "A (B) "),
        ("No year", None, "No year"),
        ("X (1995) ", None, "X (1995) "),
        ("X (1995-1996)", None, "X (1995-1996)"),
        ('"Gamma", The (2001)', 2001, '"Gamma", The '),
        ("X (1995)\n", None, "X (1995)\n"),
        (None, None, None),
    ],
)
def test_release_year(spark, title, year, short):
    row = spark.createDataFrame([(title,)], "title string").select(
        release_year("title").alias("y"), strip_release_year("title").alias("s")
    ).first()
    assert row["y"] == year
    assert row["s"] == short


def test_utc_year_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(utc_year(F.lit(1230768000)).alias("y")).first()
        assert row["y"] == 2009
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_round_to_half_goes_to_even(spark):
    df = spark.createDataFrame([(3.25,), (3.75,), (3.3,), (2.74,)], "x double")
    assert [r[0] for r in df.select(round_to_half("x")).collect()] == [3.0, 4.0, 3.5, 2.5]
    assert Fraction(3, 1) == Fraction(3.0)


def test_rating_lines_by_position(spark):
    # Made-up feed lines for the test, including malformed ones.
    lines = spark.createDataFrame(
        [
            (1, "5::10::4.5::100"),
            (2, ""),
            (3, "5::10::4::100::100"),
            (4, "1:2:3:4"),
            (5, "5::::3::100"),
            (6, " 7::8::2::99 \r"),
            (7, "UserID::MovieID::Rating::Timestamp"),
        ],
        "line_no long, line string",
    )
    rows = {r["line_no"]: r for r in parse_rating_lines(lines, keep=("line_no",)).collect()}
    assert (rows[1]["user_id"], rows[1]["item_id"], rows[1]["rating"], rows[1]["ts"]) == (5, 10, 4.5, 100)
    assert rows[2]["n_fields"] == 1 and rows[2]["user_id"] is None
    assert rows[3]["n_fields"] == 5 and rows[3]["ts"] == 100
    assert rows[4]["n_fields"] == 1
    assert rows[5]["item_id"] is None and rows[5]["rating"] == 3.0
    assert (rows[6]["user_id"], rows[6]["ts"]) == (7, 99)
    assert rows[7]["user_id"] is None and rows[7]["n_fields"] == 4


def test_title_lines_keep_quotes_and_colons(spark):
    # Made-up catalogue lines for the test.
    lines = spark.createDataFrame(
        [(1, '3::"Gamma", The (2001)::Action|Comedy'), (2, "2::Beta: Part 2 (Redux) (1995)::Drama\r"), (3, "9::T::")],
        "line_no long, line string",
    )
    rows = {r["line_no"]: r for r in parse_title_lines(lines, keep=("line_no",)).collect()}
    assert (rows[1]["item_id"], rows[1]["title"], rows[1]["genres"]) == (3, '"Gamma", The (2001)', "Action|Comedy")
    assert rows[2]["title"] == "Beta: Part 2 (Redux) (1995)" and rows[2]["genres"] == "Drama"
    assert rows[3]["genres"] == "" and rows[3]["n_fields"] == 3
