"""Jobs that profile the development set: sizes, counts, means, genres and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.time import utc_year
from halfstar.operators import profile
from halfstar.plans.study import STUDY_SPLITS_SQL, study_for
from halfstar.schemas import JOINED_COLUMNS

ACTIVE_MORE_THAN = 50
TOP_N = 10
PREVIEW_ROWS = 6


def _dev(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_for(spark, data_dir).dev()


def _dev_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_for(spark, data_dir).dev_ratings()


def dataset_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the development and holdout sets, and their row total."""
    dh = study_for(spark, data_dir).split_ratings()
    counts = dh.groupBy("split").agg(F.count("*").alias("n_rows"))
    # Both sets always get a row, with 0 when a split holds no rows; counts has at most two.
    names = spark.createDataFrame([("dev",), ("holdout",)], "split string")
    per_set = names.join(F.broadcast(counts), "split", "left").select(
        F.col("split").alias("dataset"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
    total = per_set.agg(F.lit("total").alias("dataset"), F.sum("n_rows").cast("bigint").alias("n_rows"))
    return per_set.unionByName(total).select("dataset", "n_rows", F.lit(len(JOINED_COLUMNS)).alias("n_columns"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero ratings and distinct items, users and genre strings of the development set."""
    return profile.dataset_summary(_dev(spark, data_dir))


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The development summary with approximate distinct counts (1.5% standard error)."""
    return profile.approx_dataset_summary(_dev(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column of the joined ratings, whether any value is missing."""
    return profile.missing_value_report(study_for(spark, data_dir).joined())


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_per(_dev_ratings(spark, data_dir), "user_id")


def ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_per(_dev_ratings(spark, data_dir), "item_id")


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: development rows and mean rating rounded to a half star."""
    return profile.user_rating_profile(_dev_ratings(spark, data_dir))


def item_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: development rows and mean rating."""
    return profile.mean_rating_per(_dev_ratings(spark, data_dir), "item_id")


def latest_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest development timestamp and its UTC year."""
    return (
        _dev_ratings(spark, data_dir)
        .agg(F.max("ts").alias("max_ts"))
        .select("max_ts", utc_year("max_ts").alias("year"))
    )


def rating_by_year_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per (UTC year rated, item age in the data's last year)."""
    return profile.mean_rating_per(study_for(spark, data_dir).dated(), "year_rated", "item_age")


def ratings_per_rated_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development rows and mean rating per UTC year rated."""
    return profile.mean_rating_per(
        _dev_ratings(spark, data_dir).withColumn("year_rated", utc_year("ts")), "year_rated"
    )


def release_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: rows, distinct items and mean rating."""
    return profile.profile_with_items(study_for(spark, data_dir).dated(), "release_year")


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.genre_rating_profile(_dev(spark, data_dir))


def genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.genre_combinations(_dev(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.genre_vocabulary(_dev(spark, data_dir))


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean per title for titles with more than 50 development ratings."""
    return profile.frequent_titles(_dev(spark, data_dir), ACTIVE_MORE_THAN)


def active_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every development row of users with more than 50 development rows."""
    return profile.rows_in_large_groups(_dev(spark, data_dir), "user_id", ACTIVE_MORE_THAN).select(
        *JOINED_COLUMNS
    )


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (item, title) groups with the most development rows, ties to smaller ids."""
    return (
        profile.count_per(_dev(spark, data_dir), "item_id", "title")
        .orderBy(F.desc("n"), F.asc("item_id"))
        .limit(TOP_N)
    )


def best_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent titles ranked by mean rating, keeping every title ranked 10 or better."""
    return profile.top_n_with_ties(
        frequent_titles(spark, data_dir), "mean_rating", TOP_N
    ).select("title", "n", "mean_rating", "rank")


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten single genres with the most development rows, ties by name."""
    return profile.top_genres(_dev(spark, data_dir), TOP_N)


def top_genres_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten genre counts as one row, one column per genre in rank order."""
    top = top_genres(spark, data_dir)
    names = [r["genre"] for r in top.collect()]
    return top.groupBy().pivot("genre", names).agg(F.first("n"))


def preview_dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six dated rows by user, item, time and rating."""
    return (
        study_for(spark, data_dir)
        .dated()
        .orderBy("user_id", "item_id", "ts", "rating")
        .limit(PREVIEW_ROWS)
        .select("user_id", "item_id", "ts", "title", "genres", "release_year", "year_rated", "item_age")
    )


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles (rank error under 0.01%) of development ratings per user."""
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    per_user = ratings_per_user(spark, data_dir)
    row = per_user.agg(F.percentile_approx("n", qs, 10000).alias("v"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact development ratings and approximate distinct raters per genre; only genres are looked up for the ratings."""
    st = study_for(spark, data_dir)
    rows = st.attach_titles(st.dev_ratings().select("user_id", "item_id"), st.dev_ratings())
    return profile.approx_distinct_raters_per_genre(rows)


_DEV = STUDY_SPLITS_SQL

DATASET_DIMENSIONS_SQL = _DEV + """
SELECT split AS dataset, count(*) AS n_rows, 6 AS n_columns FROM dev_holdout GROUP BY split
UNION ALL SELECT 'total', count(*), 6 FROM dev_holdout
"""

DATASET_SUMMARY_SQL = _DEV + """
SELECT count(*) FILTER (WHERE rating <> 0) AS n_ratings, count(DISTINCT item_id) AS n_items,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genre_combinations
FROM dev
"""

MISSING_VALUE_REPORT_SQL = """
WITH j AS (SELECT r.user_id, r.item_id, r.rating, r.ts, t.title, t.genres
           FROM ratings r LEFT JOIN titles t ON r.item_id = t.item_id),
f AS (SELECT bool_or(user_id IS NULL) AS user_id, bool_or(item_id IS NULL) AS item_id,
             bool_or(rating IS NULL OR isnan(rating)) AS rating, bool_or(ts IS NULL) AS ts,
             bool_or(title IS NULL) AS title, bool_or(genres IS NULL) AS genres FROM j)
SELECT "column", CASE WHEN missing THEN 'Missing Values' ELSE 'None' END AS status
FROM (UNPIVOT f ON user_id, item_id, rating, ts, title, genres INTO NAME "column" VALUE missing)
"""

RATINGS_PER_USER_SQL = _DEV + "SELECT user_id, count(*) AS n FROM dev GROUP BY user_id"

RATINGS_PER_ITEM_SQL = _DEV + "SELECT item_id, count(*) AS n FROM dev GROUP BY item_id"

USER_RATING_PROFILE_SQL = _DEV + """
SELECT user_id, count(*) AS n, round_even(avg(rating) * 2, 0) / 2 AS mean_rating FROM dev GROUP BY user_id
"""

ITEM_RATING_PROFILE_SQL = _DEV + """
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM dev GROUP BY item_id
"""

LATEST_RATING_YEAR_SQL = _DEV + """
SELECT max_ts, CAST(y AS BIGINT) AS year FROM dev_last_year
"""

RATING_BY_YEAR_AND_AGE_SQL = _DEV + """
SELECT year_rated, item_age, count(*) AS n, avg(rating) AS mean_rating FROM dated GROUP BY 1, 2
"""

RATINGS_PER_RATED_YEAR_SQL = _DEV + """
SELECT CAST(year(epoch_ms(ts * 1000)) AS BIGINT) AS year_rated, count(*) AS n, avg(rating) AS mean_rating
FROM dev GROUP BY 1
"""

RELEASE_YEAR_PROFILE_SQL = _DEV + """
SELECT release_year, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM dated GROUP BY 1
"""

GENRE_RATING_PROFILE_SQL = _DEV + """
SELECT genre, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM (SELECT item_id, rating, unnest(string_split(genres, '|')) AS genre FROM dev WHERE genres IS NOT NULL)
GROUP BY genre
"""

GENRE_COMBINATIONS_SQL = _DEV + "SELECT DISTINCT genres FROM dev"

GENRE_VOCABULARY_SQL = _DEV + """
SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM dev WHERE genres IS NOT NULL
"""

FREQUENT_TITLES_SQL = _DEV + """
SELECT title, count(*) AS n, avg(rating) AS mean_rating FROM dev GROUP BY title HAVING count(*) > 50
"""

ACTIVE_USER_ROWS_SQL = _DEV + """
SELECT * FROM dev WHERE user_id IN (SELECT user_id FROM dev GROUP BY user_id HAVING count(*) > 50)
"""

MOST_RATED_ITEMS_SQL = _DEV + """
SELECT item_id, title, count(*) AS n FROM dev GROUP BY item_id, title ORDER BY n DESC, item_id LIMIT 10
"""

BEST_RATED_TITLES_SQL = _DEV + """
SELECT * FROM (
    SELECT title, count(*) AS n, avg(rating) AS mean_rating,
           CAST(rank() OVER (ORDER BY avg(rating) DESC) AS INTEGER) AS rank
    FROM dev GROUP BY title HAVING count(*) > 50
) WHERE rank <= 10
"""

TOP_GENRES_SQL = _DEV + """
SELECT genre, count(*) AS n
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM dev WHERE genres IS NOT NULL)
GROUP BY genre ORDER BY n DESC, genre LIMIT 10
"""

PREVIEW_DATED_ROWS_SQL = _DEV + """
SELECT user_id, item_id, ts, title, genres, release_year, year_rated, item_age
FROM dated ORDER BY user_id, item_id, ts, rating LIMIT 6
"""
