"""Rating values: the half-star scale, validity and half-star rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The valid ratings: half stars from 0.5 to 5.0 (0 is not a rating).
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_valid_rating(rating: Column | str = "rating") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.isin(HALF_STARS)


def valid_rating_condition() -> Column:
    """True for a row with user, item, rating and time present and a half-star rating; else false or NULL."""
    present = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").isNotNull()
    return present & is_valid_rating("rating")


def valid_rating_rows(df: DataFrame) -> DataFrame:
    """Rows with user, item, rating and time present and a half-star rating."""
    return df.where(valid_rating_condition())


def round_to_half(x: Column | str) -> Column:
    """Round to a multiple of 0.5, exact halves of a step going to even (3.25 -> 3.0)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.bround(c * 2, 0) / 2
