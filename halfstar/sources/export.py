"""Writing ratings back as headerless '::' text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def rating_lines(ratings: DataFrame) -> DataFrame:
    """One ``line`` per rating: the four fields joined by '::', NULL as empty text.

    Integers print in plain decimal and doubles in the shortest text that
    reads back to the same value, so the lines parse back losslessly.
    """
    return ratings.select(
        F.concat_ws("::", _text("user_id"), _text("item_id"), _text("rating"), _text("ts")).alias(
            "line"
        )
    )


def export_rating_lines(ratings: DataFrame, path: str) -> None:
    """Write ``rating_lines(ratings)`` as one folder of text files."""
    rating_lines(ratings).write.mode("errorifexists").text(path)
