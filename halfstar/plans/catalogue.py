"""Jobs over the catalogue and the raw rating log: parsing, genres, shared titles, orphans, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import valid_rating_rows
from halfstar.functions.text import release_year, strip_release_year
from halfstar.operators import profile
from halfstar.operators.joins import lookup_join
from halfstar.sources.tables import load_table


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue title without its trailing '(YYYY)', and that year."""
    titles = load_table(spark, data_dir, "titles")
    return titles.select(
        "item_id",
        strip_release_year("title").alias("short_title"),
        release_year("title").alias("release_year"),
    )


def item_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue item and genre piece, exactly as written."""
    return profile.explode_genres(load_table(spark, data_dir, "titles").select("item_id", "genres"))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by more than one item id."""
    return profile.shared_titles(load_table(spark, data_dir, "titles"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item id absent from the catalogue: its rating rows and distinct users."""
    ratings = load_table(spark, data_dir, "ratings")
    ids = load_table(spark, data_dir, "titles").select("item_id")
    orphans = lookup_join(ratings, ids, ["item_id"], "left_anti", row_bytes=16)
    return profile.distinct_users_per(orphans, "item_id")


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who rated an item more than once, with how the ratings differ."""
    return profile.repeated_ratings(valid_rating_rows(load_table(spark, data_dir, "ratings")))


CLEAN_TITLES_SQL = r"""
SELECT item_id, regexp_replace(title, '\(([0-9]{4})\)$', '') AS short_title,
       CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)$', 1), '') AS BIGINT) AS release_year
FROM titles
"""

ITEM_GENRES_SQL = """
SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM titles WHERE genres IS NOT NULL
"""

SHARED_TITLES_SQL = """
SELECT title, count(*) AS n_items, list_sort(list(item_id)) AS item_ids
FROM titles GROUP BY title HAVING count(*) > 1
"""

ORPHAN_RATINGS_SQL = """
SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS n_users
FROM ratings WHERE item_id NOT IN (SELECT item_id FROM titles) GROUP BY item_id
"""

REPEATED_RATINGS_SQL = """
WITH v AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
g AS (
    SELECT user_id, item_id, count(*) AS n, count(DISTINCT (rating, ts)) AS n_distinct,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM v GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT g.*,
       (SELECT max(rating) FROM v WHERE v.user_id = g.user_id AND v.item_id = g.item_id AND v.ts = g.first_ts) AS first_rating,
       (SELECT max(rating) FROM v WHERE v.user_id = g.user_id AND v.item_id = g.item_id AND v.ts = g.last_ts) AS last_rating
FROM g
"""
