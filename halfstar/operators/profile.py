"""Profiles of a rating table: counts, means, distinct values and genres.

Genre work counts rows per whole genre string (or per string and key)
before splitting it into single genres, so the explode runs over a small
pre-aggregated table rather than over every rating. Only the estimate of
raters per genre splits every row, since users hardly repeat per string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import round_to_half
from halfstar.operators.joins import lookup_join

# Genre strings separate single genres with a literal '|'.
GENRE_SEPARATOR = r"\|"


def explode_genres(df: DataFrame, column: str = "genres", out: str = "genre") -> DataFrame:
    """One row per piece of the pipe-separated ``column``; NULL gives no row."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.split(F.col(column), GENRE_SEPARATOR, -1)).alias(out))


def count_per(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def mean_rating_per(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))


def genre_combinations(df: DataFrame) -> DataFrame:
    return df.select("genres").distinct()


def genre_vocabulary(df: DataFrame) -> DataFrame:
    return explode_genres(genre_combinations(df)).select("genre").distinct()


def dataset_summary(df: DataFrame) -> DataFrame:
    """Non-zero ratings and exact distinct items, users and genre strings (NULL counts once)."""
    return df.agg(
        F.count_if(F.col("rating") != 0).alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct(F.struct("genres")).alias("n_genre_combinations"),
    )


def approx_dataset_summary(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """As ``dataset_summary`` with HyperLogLog estimates of the distinct counts."""
    return df.agg(
        F.count_if(F.col("rating") != 0).alias("n_ratings"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct(F.struct("genres"), rsd).alias("n_genre_combinations"),
    )


def missing_value_report(df: DataFrame) -> DataFrame:
    """Per column: 'Missing Values' when any value is NULL (or NaN for doubles), else 'None'."""
    flags = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(f.name)
        flags.append(F.bool_or(missing).alias(f.name))
    wide = df.agg(*flags)
    long = wide.unpivot([], df.columns, "column", "missing")
    return long.select(
        "column", F.when(F.col("missing"), F.lit("Missing Values")).otherwise(F.lit("None")).alias("status")
    )


def user_rating_profile(df: DataFrame) -> DataFrame:
    """Per user: rows and the mean rating rounded to a half star (halves to even)."""
    return df.groupBy("user_id").agg(
        F.count("*").alias("n"), round_to_half(F.avg("rating")).alias("mean_rating")
    )


def frequent_titles(df: DataFrame, more_than: int = 50) -> DataFrame:
    """Count and mean per title (ids sharing a title merge) for titles with over ``more_than`` rows."""
    return mean_rating_per(df, "title").where(F.col("n") > more_than)


def rows_in_large_groups(df: DataFrame, key: str, more_than: int = 50) -> DataFrame:
    """Every row whose ``key`` has over ``more_than`` rows.

    Counts are aggregated map-side and joined back, so a hot key does not
    land in one window partition.
    """
    large = count_per(df, key).where(F.col("n") > more_than).select(key)
    return lookup_join(df, large, [key], "left_semi", row_bytes=16)


def top_n_with_ties(df: DataFrame, by: str, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """Rows whose descending rank on ``by`` is at most ``n``; ties share a rank.

    A row's rank is one more than the rows above it, so exactly the rows at
    or above the n-th largest value rank n or better. That value comes from a
    distributed top-n (at most n values reach the driver), and only the rows
    at or above it, the answer itself, are ranked in one window.
    """
    top = df.select(by).orderBy(F.desc(by)).limit(n).collect()
    cut = top[-1][0] if len(top) == n else None
    kept = df if cut is None else df.where(F.col(by) >= F.lit(cut))
    w = Window.orderBy(F.desc(by))
    return kept.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def genre_counts(df: DataFrame) -> DataFrame:
    """Rows per single genre: counted per whole string first, then split and summed."""
    per_string = df.where(F.col("genres").isNotNull()).groupBy("genres").agg(F.count("*").alias("n"))
    return explode_genres(per_string).groupBy("genre").agg(F.sum("n").cast("bigint").alias("n"))


def top_genres(df: DataFrame, n: int = 10) -> DataFrame:
    return genre_counts(df).orderBy(F.desc("n"), F.asc("genre")).limit(n)


def genre_rating_profile(df: DataFrame) -> DataFrame:
    """Per single genre: rows, distinct items and mean rating."""
    per_item = (
        df.where(F.col("genres").isNotNull())
        .groupBy("genres", "item_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    )
    return (
        explode_genres(per_item)
        .groupBy("genre")
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            F.count_distinct("item_id").alias("n_items"),
            (F.sum("s") / F.sum("n")).alias("mean_rating"),
        )
    )


def approx_distinct_raters_per_genre(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Per single genre: exact rows and an estimate of distinct users.

    Rows are split into genres first: a task then holds one small sketch per
    genre, while counts per genre string and user would be nearly as many as
    the rows.
    """
    return (
        explode_genres(df.select("genres", "user_id"))
        .groupBy("genre")
        .agg(F.count("*").alias("n_ratings"), F.approx_count_distinct("user_id", rsd).alias("n_users"))
    )


def repeated_ratings(df: DataFrame) -> DataFrame:
    """Per (user, item) rated more than once: counts, first and last time and rating.

    Of several rows at the first (or last) time, the largest rating is taken.
    Exact repeats are counted per distinct (rating, time) first, so a group
    of copies collapses before the shuffle by (user, item).
    """
    copies = df.groupBy("user_id", "item_id", "rating", "ts").agg(F.count("*").alias("c"))
    grouped = copies.groupBy("user_id", "item_id").agg(
        F.sum("c").alias("n"),
        F.count("*").alias("n_distinct"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.struct((-F.col("ts")).alias("t"), F.col("rating").alias("r"))).alias("_first"),
        F.max(F.struct(F.col("ts").alias("t"), F.col("rating").alias("r"))).alias("_last"),
    )
    return grouped.where(F.col("n") > 1).select(
        "user_id",
        "item_id",
        F.col("n").cast("bigint").alias("n"),
        "n_distinct",
        "first_ts",
        "last_ts",
        F.col("_first.r").alias("first_rating"),
        F.col("_last.r").alias("last_rating"),
    )


def profile_with_items(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: rows, distinct items and mean rating.

    Rows are summed per (key, item) first, so the distinct count needs no
    expansion of the rows and a hot key arrives pre-aggregated.
    """
    per_item = df.groupBy(key, "item_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    return per_item.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count("*").alias("n_items"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def distinct_users_per(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: rows and distinct users, counted per (key, user) first."""
    per_user = df.groupBy(key, "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy(key).agg(F.sum("n").cast("bigint").alias("n"), F.count("*").alias("n_users"))


def shared_titles(titles: DataFrame) -> DataFrame:
    """Titles held by two or more item ids, with the ids in ascending order."""
    return (
        titles.groupBy("title")
        .agg(F.count("*").alias("n_items"), F.array_sort(F.collect_list("item_id")).alias("item_ids"))
        .where(F.col("n_items") > 1)
    )
