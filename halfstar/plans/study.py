"""One rating study over one data folder, with its materialized tables.

The study draws a 10% stratified holdout from the valid ratings, keeping in
it only ratings whose user and item also occur in the development rest;
adds date features to the development rows; draws an 80/20 train and
validation split from them and keeps only items present on both sides.
Each split is written once to the study's workspace and read back by every
job, so reruns reuse it and scores stay the same. The splits are made of the
ratings alone; the catalogue is joined to them only for jobs that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import __version__
from halfstar.functions.ratings import valid_rating_rows
from halfstar.functions.text import release_year
from halfstar.functions.time import utc_year
from halfstar.operators.joins import lookup_join
from halfstar.operators.sampling import quantile_strata
from halfstar.operators.splits import (
    add_date_features,
    align_on_item,
    holdout_split,
    item_alignment,
    validation_draw,
)
from halfstar.schemas import DATED_COLUMNS, JOINED_COLUMNS, RATING_COLUMNS
from halfstar.sources.tables import load_table, table_path
from halfstar.workspace import Workspace, checkpoint_root, input_fingerprint

HOLDOUT_SHARE = 0.1
VALIDATION_SHARE = 0.2
SEED = 1

# Estimated bytes per catalogue row, for the broadcast size check.
_TITLE_ROW_BYTES = 160

_STUDIES: dict[tuple[str, str, str], "Study"] = {}


def study_for(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> "Study":
    """The study of the tables now in ``data_dir``.

    Its tables are kept under ``output_dir``, or the session's shared folder,
    in a folder named after the input files. Unchanged input finds them
    again; changed input starts a new study beside them.
    """
    data_dir = data_dir.rstrip("/")
    tag = input_fingerprint(spark, [table_path(data_dir, "ratings"), table_path(data_dir, "titles")])
    root = f"{(output_dir or f'{checkpoint_root(spark)}/halfstar-{__version__}').rstrip('/')}/study-{tag}"
    key = (spark.sparkContext.applicationId, data_dir, root)
    if key not in _STUDIES:
        _STUDIES[key] = Study(load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "titles"), root)
    return _STUDIES[key]


class Study:
    """The study of a rating log and a catalogue; ``root`` is the folder for its tables."""

    def __init__(self, ratings: DataFrame, titles: DataFrame, root: str):
        self.spark = ratings.sparkSession
        self.ratings = ratings
        self.titles = titles
        self.workspace = Workspace(self.spark, root)
        self._tables: dict[str, DataFrame] = {}
        self._values: dict[str, object] = {}

    # Inputs -----------------------------------------------------------------

    def titles_count(self) -> int:
        if "titles_count" not in self._values:
            self._values["titles_count"] = self.titles.count()
        return self._values["titles_count"]

    def attach_titles(self, rows: DataFrame, counted: DataFrame | None = None) -> DataFrame:
        """``rows`` left-joined to the catalogue on item_id; ``counted`` is as in ``lookup_join``."""
        return lookup_join(
            rows,
            self.titles,
            ["item_id"],
            "left",
            row_bytes=_TITLE_ROW_BYTES,
            table_rows=self.titles_count(),
            counted=counted,
        )

    def joined(self) -> DataFrame:
        """Every rating with its catalogue title and genres (NULL without a catalogue row)."""
        return self.attach_titles(self.ratings).select(*JOINED_COLUMNS)

    def valid(self) -> DataFrame:
        return valid_rating_rows(self.ratings)

    # Development and holdout --------------------------------------------------

    def _table(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.workspace.table(name, build)
        return self._tables[name]

    def _build_holdout_split(self) -> DataFrame:
        return holdout_split(
            self.valid(), HOLDOUT_SHARE, SEED, keep=lambda keyed: self.workspace.table("holdout_draw", lambda: keyed)
        )

    def split_ratings(self) -> DataFrame:
        """Valid ratings labelled 'dev' or 'holdout', without the catalogue's columns (written once)."""
        return self._table("split_ratings", self._build_holdout_split)

    def dev_ratings(self) -> DataFrame:
        return self.split_ratings().where(F.col("split") == "dev").select(*RATING_COLUMNS)

    def holdout_ratings(self) -> DataFrame:
        return self.split_ratings().where(F.col("split") == "holdout").select(*RATING_COLUMNS)

    def _build_dev_holdout(self) -> DataFrame:
        return self.attach_titles(self.split_ratings()).select(*JOINED_COLUMNS, "return_reason", "split")

    def dev_holdout(self) -> DataFrame:
        """Valid ratings with title and genres, labelled 'dev' or 'holdout' (written once)."""
        return self._table("dev_holdout", self._build_dev_holdout)

    def dev(self) -> DataFrame:
        return self.dev_holdout().where(F.col("split") == "dev").select(*JOINED_COLUMNS)

    def holdout(self) -> DataFrame:
        return self.dev_holdout().where(F.col("split") == "holdout").select(*JOINED_COLUMNS)

    def holdout_returns(self) -> DataFrame:
        return self.dev_holdout().where(F.col("return_reason").isNotNull()).select(
            *JOINED_COLUMNS, F.col("return_reason").alias("reason")
        )

    def rating_strata(self) -> DataFrame:
        valid = self.valid()
        return quantile_strata(valid, "rating")

    # Date features ------------------------------------------------------------

    def latest(self) -> tuple[int | None, int | None]:
        """Largest development timestamp and its UTC year."""
        if "latest" not in self._values:
            row = self.dev_ratings().agg(F.max("ts").alias("max_ts")).first()
            max_ts = row["max_ts"]
            year = None
            if max_ts is not None:
                year = self.spark.range(1).select(utc_year(F.lit(max_ts)).alias("y")).first()["y"]
            self._values["latest"] = (max_ts, year)
        return self._values["latest"]

    def dated(self) -> DataFrame:
        """Development rows with release year, stripped title, UTC year rated and item age."""
        _, last_year = self.latest()
        return add_date_features(self.dev(), last_year)

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Rating rows with their title and genres, and the date features of ``dated``."""
        _, last_year = self.latest()
        return add_date_features(self.attach_titles(rows), last_year)

    def item_release_years(self) -> DataFrame:
        items = self.dev_ratings().select("item_id").distinct()
        return self.attach_titles(items).select("item_id", release_year("title").alias("release_year"))

    def holdout_release_years(self) -> DataFrame:
        """Holdout rows with their item's release year; every such item has development ratings too."""
        rows = self.attach_titles(self.holdout_ratings())
        return rows.select(*JOINED_COLUMNS, release_year("title").alias("release_year"))

    # Train and validation -------------------------------------------------------

    def _validation_draw(self) -> DataFrame:
        if "validation_draw" not in self._tables:
            self._tables["validation_draw"] = validation_draw(
                self.dev_ratings(), VALIDATION_SHARE, SEED,
                keep=lambda keyed: self.workspace.table("validation_draw", lambda: keyed),
            )
        return self._tables["validation_draw"]

    def item_alignment(self) -> DataFrame:
        """Per item: train and validation candidates and whether both sides have some."""
        return self._table("item_alignment", lambda: item_alignment(self._validation_draw()))

    def _build_aligned_ratings(self) -> DataFrame:
        return align_on_item(self._validation_draw(), self.item_alignment()).select(*RATING_COLUMNS, "split")

    def aligned_ratings(self) -> DataFrame:
        """The rows of ``train_validation`` without catalogue and date columns (written once)."""
        return self._table("aligned_ratings", self._build_aligned_ratings)

    def train_ratings(self) -> DataFrame:
        return self.aligned_ratings().where(F.col("split") == "train").select(*RATING_COLUMNS)

    def validation_ratings(self) -> DataFrame:
        return self.aligned_ratings().where(F.col("split") == "validation").select(*RATING_COLUMNS)

    def _build_train_validation(self) -> DataFrame:
        _, last_year = self.latest()
        rows = self.attach_titles(self.aligned_ratings())
        return add_date_features(rows, last_year, "split")

    def train_validation(self) -> DataFrame:
        """Dated rows labelled 'train' or 'validation' after item alignment (written once)."""
        return self._table("train_validation", self._build_train_validation)

    def train(self) -> DataFrame:
        return self.train_validation().where(F.col("split") == "train").select(*DATED_COLUMNS)

    def validation(self) -> DataFrame:
        return self.train_validation().where(F.col("split") == "validation").select(*DATED_COLUMNS)


# The study's splits in DuckDB SQL over views ``ratings`` and ``titles``: a
# chain of named subqueries that a query appends its SELECT to. Quotas are
# computed in double precision, as in the Spark jobs.
STUDY_SPLITS_SQL = r"""
WITH valid AS (
    SELECT user_id, item_id, rating, ts FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
valid_breaks AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM valid
),
holdout_ranked AS (
    SELECT v.*, s,
           row_number() OVER (PARTITION BY s ORDER BY h) AS rn,
           count(*) OVER (PARTITION BY s) AS ns
    FROM (
        SELECT v.*, 1 + len(list_filter(vb.b[2:], lambda x: x < v.rating)) AS s,
               md5(concat_ws('|', 'holdout', '1', v.user_id, v.item_id, v.ts, CAST(v.rating * 2 AS INTEGER))) AS h
        FROM valid v, valid_breaks vb
    ) v
),
holdout_drawn AS (
    SELECT user_id, item_id, rating, ts, rn <= ceil(CAST(0.1 AS DOUBLE) * ns) AS cand FROM holdout_ranked
),
holdout_rest AS (SELECT * FROM holdout_drawn WHERE NOT cand),
holdout_checked AS (
    SELECT c.user_id, c.item_id, c.rating, c.ts,
           c.user_id IN (SELECT user_id FROM holdout_rest) AS u_ok,
           c.item_id IN (SELECT item_id FROM holdout_rest) AS i_ok
    FROM holdout_drawn c WHERE c.cand
),
dev_holdout_keys AS (
    SELECT user_id, item_id, rating, ts, 'dev' AS split, CAST(NULL AS VARCHAR) AS return_reason FROM holdout_rest
    UNION ALL
    SELECT user_id, item_id, rating, ts,
           CASE WHEN u_ok AND i_ok THEN 'holdout' ELSE 'dev' END,
           CASE WHEN u_ok AND i_ok THEN NULL WHEN i_ok THEN 'user' WHEN u_ok THEN 'item' ELSE 'both' END
    FROM holdout_checked
),
dev_holdout AS (
    SELECT k.user_id, k.item_id, k.rating, k.ts, t.title, t.genres, k.split, k.return_reason
    FROM dev_holdout_keys k LEFT JOIN titles t ON k.item_id = t.item_id
),
dev AS (SELECT user_id, item_id, rating, ts, title, genres FROM dev_holdout WHERE split = 'dev'),
holdout AS (SELECT user_id, item_id, rating, ts, title, genres FROM dev_holdout WHERE split = 'holdout'),
dev_last_year AS (SELECT max(ts) AS max_ts, year(epoch_ms(max(ts) * 1000)) AS y FROM dev),
dated AS (
    SELECT d.user_id, d.item_id, d.rating, d.ts,
           regexp_replace(d.title, '\(([0-9]{4})\)$', '') AS title,
           d.genres,
           CAST(NULLIF(regexp_extract(d.title, '\(([0-9]{4})\)$', 1), '') AS BIGINT) AS release_year,
           CAST(year(epoch_ms(d.ts * 1000)) AS BIGINT) AS year_rated,
           CAST(y.y AS BIGINT) - CAST(NULLIF(regexp_extract(d.title, '\(([0-9]{4})\)$', 1), '') AS BIGINT) AS item_age
    FROM dev d, dev_last_year y
),
dated_breaks AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM dated
),
validation_ranked AS (
    SELECT v.*,
           row_number() OVER (PARTITION BY s ORDER BY h) AS rn,
           count(*) OVER (PARTITION BY s) AS ns
    FROM (
        SELECT v.*, 1 + len(list_filter(db.b[2:], lambda x: x < v.rating)) AS s,
               md5(concat_ws('|', 'valid', '1', v.user_id, v.item_id, v.ts, CAST(v.rating * 2 AS INTEGER))) AS h
        FROM dated v, dated_breaks db
    ) v
),
validation_drawn AS (
    SELECT user_id, item_id, rating, ts, title, genres, release_year, year_rated, item_age,
           rn <= ceil(CAST(0.2 AS DOUBLE) * ns) AS val
    FROM validation_ranked
),
item_alignment AS (
    SELECT item_id, count(*) FILTER (WHERE NOT val) AS n_train, count(*) FILTER (WHERE val) AS n_validation
    FROM validation_drawn GROUP BY item_id
),
train_validation AS (
    SELECT d.user_id, d.item_id, d.rating, d.ts, d.title, d.genres, d.release_year, d.year_rated, d.item_age,
           CASE WHEN d.val THEN 'validation' ELSE 'train' END AS split
    FROM validation_drawn d
    WHERE d.item_id IN (SELECT item_id FROM item_alignment WHERE n_train > 0 AND n_validation > 0)
),
train AS (SELECT * EXCLUDE (split) FROM train_validation WHERE split = 'train'),
validation AS (SELECT * EXCLUDE (split) FROM train_validation WHERE split = 'validation')
"""
