"""Text round trips and feed application on small built tables."""

import os
import tempfile
from halfstar.sources.export import export_rating_lines, rating_lines
from halfstar.sources.lines import parse_rating_lines, read_rating_text, read_title_text
from halfstar.workspace import Workspace

SCHEMA = "user_id long, item_id long, rating double, ts long"


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_round_trip(spark):
    rows = [(1, 2, 3.5, 100), (1, 2, 3.5, 100), (None, 5, 0.0, None), (9007199254740993, 7, None, -5), (3, 4, 1e-7, 0)]
    ratings = spark.createDataFrame(rows, SCHEMA)
    folder = tempfile.mkdtemp(prefix="halfstar-export-")
    export_rating_lines(ratings, f"{folder}/lines")
    back = read_rating_text(spark, f"{folder}/lines")
    assert _multiset(back) == _multiset(ratings)
    lines = {r["line"] for r in rating_lines(ratings).collect()}
    assert "1::2::3.5::100" in lines and "::5::0.0::" in lines


def test_catalogue_text_keeps_quotes(spark):
    folder = tempfile.mkdtemp(prefix="halfstar-titles-")
    with open(os.path.join(folder, "movies.dat"), "w") as f:
        f.write('3::"Gamma", The (2001)::Action|Comedy\n2::Beta: Part 2 (Redux) (1995)::Drama\n')
    got = {r["item_id"]: (r["title"], r["genres"]) for r in read_title_text(spark, folder).collect()}
    assert got[3] == ('"Gamma", The (2001)', "Action|Comedy")
    assert got[2] == ("Beta: Part 2 (Redux) (1995)", "Drama")


def test_workspace_never_overwrites(spark):
    root = tempfile.mkdtemp(prefix="halfstar-ws-")
    ws = Workspace(spark, root)
    first = ws.table("t", lambda: spark.range(3))
    again = ws.table("t", lambda: spark.range(10))
    assert first.count() == again.count() == 3
    os.makedirs(f"{root}/u")
    open(f"{root}/u/part-0", "w").close()
    path, done = ws.location("u")
    assert path.endswith("u.attempt-1") and not done


def test_cast_columns_by_position(spark):
    from halfstar.schemas import RATINGS
    from halfstar.sources.lines import cast_columns

    raw = spark.createDataFrame([("3.7", "x", "", "12")], "a string, b string, c string, d string")
    row = cast_columns(raw, RATINGS).first()
    assert row.asDict() == {"user_id": 3, "item_id": None, "rating": None, "ts": 12}


def test_rating_text_with_other_separator(spark):
    from halfstar.sources.lines import read_rating_text

    folder = tempfile.mkdtemp(prefix="halfstar-sep-")
    with open(os.path.join(folder, "r.txt"), "w") as f:
        f.write("1|2|4.5|100\n3|x|2|\n")
    rows = sorted(tuple(r) for r in read_rating_text(spark, folder, sep="|").collect())
    assert rows == [(1, 2, 4.5, 100), (3, None, 2.0, None)]


def test_rows_not_in_matches_nulls(spark):
    from halfstar.operators.joins import rows_not_in

    left = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "k long, t string")
    right = spark.createDataFrame([(1, None), (3, "b")], "k long, t string")
    assert sorted(tuple(r) for r in rows_not_in(left, right).collect()) == [(2, "a")]
