"""Jobs that build and describe the study's splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.plans.study import STUDY_SPLITS_SQL, study_for
from halfstar.schemas import DATED_COLUMNS, JOINED_COLUMNS


def joined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its catalogue title and genres; ratings without one keep NULLs."""
    return study_for(spark, data_dir).joined()


def prepare_dev_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings split into 'dev' and a 10% stratified 'holdout' of known users and items."""
    return study_for(spark, data_dir).dev_holdout().select(*JOINED_COLUMNS, "split")


def quantile_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating strata of the splits: bounds and row counts."""
    return study_for(spark, data_dir).rating_strata()


def holdout_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout candidates moved back to 'dev' because their user or item would be unseen."""
    return study_for(spark, data_dir).holdout_returns()


def dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development rows with release year, stripped title, UTC year rated and item age."""
    return study_for(spark, data_dir).dated()


def prepare_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated rows split 80/20 into 'train' and 'validation', keeping items on both sides."""
    return study_for(spark, data_dir).train_validation().select(*DATED_COLUMNS, "split")


def align_on_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: train and validation candidates and whether alignment kept it."""
    return study_for(spark, data_dir).item_alignment().select(
        "item_id", "n_train", "n_validation", "kept"
    )


def item_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each development item with the release year parsed from its title."""
    return study_for(spark, data_dir).item_release_years()


def holdout_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with their item's release year from the development data."""
    return study_for(spark, data_dir).holdout_release_years().select(
        *JOINED_COLUMNS, "release_year"
    )


def validation_unseen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation users without a training rating, with their validation row counts."""
    st = study_for(spark, data_dir)
    train_users = st.train_ratings().select("user_id").distinct()
    return (
        st.validation_ratings()
        .join(train_users, "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.count("*").alias("n"))
    )


JOINED_RATINGS_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.ts, t.title, t.genres
FROM ratings r LEFT JOIN titles t ON r.item_id = t.item_id
"""

PREPARE_DEV_HOLDOUT_SQL = STUDY_SPLITS_SQL + """
SELECT user_id, item_id, rating, ts, title, genres, split FROM dev_holdout
"""

QUANTILE_STRATA_SQL = STUDY_SPLITS_SQL + """,
bounds AS (
    SELECT CASE WHEN len(b) = 1 THEN 1 ELSE k END AS stratum,
           CASE WHEN len(b) = 1 THEN b[1] ELSE b[k] END AS low,
           CASE WHEN len(b) = 1 THEN b[1] ELSE b[k + 1] END AS high
    FROM valid_breaks, range(1, greatest(len(b), 2)) AS t(k)
),
strata_counts AS (
    SELECT 1 + len(list_filter(vb.b[2:], lambda x: x < v.rating)) AS stratum, count(*) AS n
    FROM valid v, valid_breaks vb GROUP BY 1
)
SELECT CAST(b.stratum AS INTEGER) AS stratum, b.low, b.high, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bounds b LEFT JOIN strata_counts c ON b.stratum = c.stratum
"""

HOLDOUT_RETURNS_SQL = STUDY_SPLITS_SQL + """
SELECT user_id, item_id, rating, ts, title, genres, return_reason AS reason
FROM dev_holdout WHERE return_reason IS NOT NULL
"""

DATED_RATINGS_SQL = STUDY_SPLITS_SQL + """
SELECT * FROM dated
"""

PREPARE_TRAIN_VALIDATION_SQL = STUDY_SPLITS_SQL + """
SELECT * FROM train_validation
"""

ALIGN_ON_ITEM_SQL = STUDY_SPLITS_SQL + """
SELECT item_id, CAST(n_train AS BIGINT) AS n_train, CAST(n_validation AS BIGINT) AS n_validation,
       n_train > 0 AND n_validation > 0 AS kept
FROM item_alignment
"""

ITEM_RELEASE_YEARS_SQL = STUDY_SPLITS_SQL + """
SELECT DISTINCT item_id, release_year FROM dated
"""

HOLDOUT_RELEASE_YEARS_SQL = STUDY_SPLITS_SQL + """
SELECT h.user_id, h.item_id, h.rating, h.ts, h.title, h.genres, y.release_year
FROM holdout h LEFT JOIN (SELECT DISTINCT item_id, release_year FROM dated) y ON h.item_id = y.item_id
"""

VALIDATION_UNSEEN_USERS_SQL = STUDY_SPLITS_SQL + """
SELECT user_id, count(*) AS n FROM validation
WHERE user_id NOT IN (SELECT user_id FROM train)
GROUP BY user_id
"""
